"""Span-level language identification for mixed-language text.

Each word's candidate languages are restricted to those that use its script. A Naive Bayes model
over hashed character n-grams scores the word for each candidate, and Viterbi decoding finds the
most likely language sequence, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from barflow.llm.arrays import lengths_to_offsets, slice_by_budget
from barflow.llm.rows import hash_fraction, unwrap_docs, with_struct_fields, wrap_docs
from barflow.llm.scripts import (
    GRAM_LENGTHS,
    SCRIPT_COUNT,
    TokenizedTexts,
    get_script_table,
)
from barflow.llm.text import null_to_empty
from barflow.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 4000
MAX_LANGUAGES = 256
SWITCH_PENALTY = 16.0
MIN_SCORE = 0.65

_BUCKET_BITS = 16
# Feature layout per language: n-gram buckets, one sentinel bucket for invalid n-grams, then scripts.
_BUCKETS = 1 << _BUCKET_BITS
_NUM_FEATURES = _BUCKETS + 1 + SCRIPT_COUNT
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.01
# Cap each word's evidence against a candidate so a single name or loanword cannot cause a switch.
_WORD_EVIDENCE = 6.0
_NON_CANDIDATE_SCORE = -1e4
_SCORES_PER_BATCH = 1 << 23

_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]
)
_RESULT_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("lang_spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities and script usage flags, with one column per language.

    The model takes 0.25 MiB per language, regardless of the training set size.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def score(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each distinct word's log-likelihood per language, relative to its best candidate."""
        ngram_scores = sum(
            self.gram_scores.take(buckets, axis=0)
            for buckets in tokens.gram_buckets(_BUCKET_BITS)
        )
        # Each letter appears in n-grams of every length, so normalize to avoid overcounting it.
        scores = (
            np.add.reduceat(
                ngram_scores, lengths_to_offsets(tokens.padded_lengths)[:-1]
            )
            / GRAM_LENGTHS
        )
        candidates = self.uses_script[tokens.scripts]
        best_scores = scores.max(
            axis=1, where=candidates, initial=-np.inf, keepdims=True
        )
        scores = np.where(
            candidates,
            np.maximum(scores - best_scores, -_WORD_EVIDENCE),
            _NON_CANDIDATE_SCORE,
        )
        return np.ascontiguousarray(scores.T * candidates.any(axis=1))


def train_language_model(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by row
    hash. To bound the model size, more than ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """
    labelled_df = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    sample_rates = F.lit(
        [docs_per_language / doc_counts[lang] for lang in languages]
    ).cast("array<double>")
    sample_df = labelled_df.where(
        hash_fraction("doc_id", "text") < F.get(sample_rates, lang_index)
    )
    partial_counts_df = sample_df.select(
        lang_index.alias("language"), _sanitize_utf8("text")
    ).mapInArrow(
        partial(_count_features, len(languages)),
        "language long, feature long, count double",
    )
    totals = partial_counts_df.groupBy("language", "feature").sum("count").toArrow()
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        2
    ].to_numpy()
    return _fit_from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``, using only ``text``.

    Each span has a ``start``, an exclusive ``end`` and a ``lang``. ``lang_pred`` is the language
    whose spans contain the most letters, with ties broken by name. ``score`` is its fraction of all
    letters times its probability given those spans, so letters in unsupported scripts lower the
    score, possibly to 0. The result is ``und``, 0 and no spans if the text is null or has no
    letters, or if the model has no languages.

    Rows are scored independently, so duplicates get the same result. Texts are not truncated, empty
    input returns no rows, and output columns overwrite existing columns of the same name.
    """
    if switch_penalty <= 0:
        raise ValueError("switch_penalty must be positive")
    max_batch_bytes = _SCORES_PER_BATCH // max(len(model.languages), 4)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        script_table = get_script_table()
        for batch in batches:
            results = []
            for texts in _iter_text_batches(batch, max_batch_bytes):
                results += _identify_batch(
                    texts, TokenizedTexts(texts, script_table), model, switch_penalty
                )
            yield pa.array(results, _RESULT_TYPE)

    return with_struct_fields(docs, identify_udf(_sanitize_utf8("text")))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, with a detected language and a score of at least ``min_score``."""
    scored_df = identify_languages(wrap_docs(docs, text=F.col("text")), model)
    return unwrap_docs(
        scored_df.where((F.size("lang_spans") > 0) & (F.col("score") >= min_score))
    )


def _sanitize_utf8(col_name: str) -> Column:
    return F.make_valid_utf8(null_to_empty(col_name)).alias(col_name)


def _iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[list[str]]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    return (
        texts[batch_slice].to_pylist()
        for batch_slice in slice_by_budget(byte_lengths, max_bytes)
    )


def _count_features(
    languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    script_table = get_script_table()
    counts = np.zeros((languages, _NUM_FEATURES))
    for batch in batches:
        for lang_index in batch["language"].unique().to_pylist():
            lang_texts = batch["text"].filter(pc.equal(batch["language"], lang_index))
            for texts in _iter_text_batches(lang_texts, _SCORES_PER_BATCH // 4):
                counts[lang_index] += _extract_features(
                    TokenizedTexts(texts, script_table)
                )
    nonzero = np.nonzero(counts)
    yield pa.record_batch(
        [*nonzero, counts[nonzero]], names=["language", "feature", "count"]
    )


def _extract_features(tokens: TokenizedTexts) -> np.ndarray:
    word_counts = np.bincount(tokens.kind, minlength=len(tokens.scripts))
    weights = np.repeat(word_counts, tokens.padded_lengths)
    ngram_counts = sum(
        np.bincount(buckets, weights, _BUCKETS + 1)
        for buckets in tokens.gram_buckets(_BUCKET_BITS)
    )
    return np.concatenate(
        [ngram_counts, np.bincount(tokens.scripts, word_counts, SCRIPT_COUNT)]
    )


def _fit_from_counts(languages: list[str], counts: np.ndarray) -> LanguageModel:
    has_data = counts.any(axis=0)
    ngram_counts = counts[:_BUCKETS, has_data]
    script_counts = counts[_BUCKETS + 1 :, has_data]
    # Smooth so an unseen n-gram has the same probability in every language, regardless of data size.
    probs = (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + _SMOOTHING / _BUCKETS
    return LanguageModel(
        languages=tuple(
            name for name, has_words in zip(languages, has_data) if has_words
        ),
        gram_scores=np.ascontiguousarray(
            np.pad(np.log(probs), [(0, 1), (0, 0)]), np.float32
        ),
        uses_script=script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def _identify_batch(
    texts: list[str], tokens: TokenizedTexts, model: LanguageModel, penalty: float
) -> list[tuple]:
    scores = model.score(tokens).take(tokens.kind, axis=1)
    known_letters = (
        tokens.length * model.uses_script.any(axis=1)[tokens.scripts][tokens.kind]
    )
    results = []
    for text, (doc_start, doc_end) in zip(texts, pairwise(tokens.bounds.tolist())):
        if not model.languages or not any(map(str.isalpha, text)):
            results.append((UNDETERMINED, 0.0, []))
            continue
        letter_counts = np.zeros(len(model.languages))
        lang_scores, spans = {}, []
        for start, stop, lang_index in viterbi_decode(
            scores[:, doc_start:doc_end], penalty
        ):
            run = slice(doc_start + start, doc_start + stop)
            last_word = doc_start + stop - 1
            letter_counts[lang_index] += known_letters[run].sum()
            lang_scores[lang_index] = lang_scores.get(lang_index, 0) + scores[
                :, run
            ].sum(axis=1, dtype=float)
            span_end = tokens.start[last_word] + tokens.length[last_word]
            spans.append(
                (tokens.start[run.start], span_end, model.languages[lang_index])
            )
        pred_index = (
            int(letter_counts.argmax()) if letter_counts.any() else min(lang_scores)
        )
        odds = np.exp(lang_scores[pred_index] - lang_scores[pred_index].max())
        coverage = letter_counts[pred_index] / tokens.length[doc_start:doc_end].sum()
        results.append(
            (
                model.languages[pred_index],
                coverage * odds[pred_index] / odds.sum(),
                spans,
            )
        )
    return results
