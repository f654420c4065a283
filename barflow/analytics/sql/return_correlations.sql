-- uses: pair_correlations
SELECT * FROM pair_correlations WHERE abs(correlation) >= 0.5
