-- uses: typed_records
-- The topic records with an integer time, a string symbol and a bar object.
SELECT * FROM typed_records WHERE origin = 'topic' AND envelope_defect IS NULL
