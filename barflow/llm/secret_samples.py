"""Synthetic training data for the secret scanner, for corpora without manual labels.

Negative samples are corpus words or common programming terms, formatted as identifiers and paths.
Positive (random) samples are hash digests in common key encodings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import pushdown_barrier
from barflow.llm.rows import hash_fraction
from barflow.llm.text import null_to_empty

SAMPLE_DOCS = 2000
DRAWS_PER_DOC = 8

# Words that are common in source code identifiers and URLs.
IDENTIFIER_WORDS = """
    abstract access account action adapter address amount application array async attribute
    background batch block body buffer build button cache callback change check child class click
    client column command component config connection content context controller count create
    current custom data database debug default delete description display document download element
    empty engine error event exception execute export factory field file filter find first format
    frame function get global graph group handler hash header height http image impl import index
    info input instance item java job json key layout length level library link list load lock
    manager map max memory message method model module name network next node number object offset
    option output package page parser path policy process project property provider proxy public
    query queue read request resource response result schema search security server service session
    set size source start status storage stream string style sync system table task test thread
    time type update url user util valid value version view width window worker write xml zone
""".split()

_PLAIN_WORD_PATTERN = r"(?<!\S)[A-Za-z][a-z]{1,39}(?![^\s.,;:!?])"


def generate_labelled_tokens(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """Generate (``token``, ``is_random``) rows from up to roughly ``sample_docs`` documents.

    Each sampled document yields ``DRAWS_PER_DOC`` tokens per class, even if its text is null or empty.
    The output is deterministic for a given set of documents.
    """
    sample = docs.filter(hash_fraction("doc_id", "text") * docs.count() < sample_docs)
    words = pushdown_barrier(
        F.regexp_extract_all(null_to_empty("text"), F.lit(_PLAIN_WORD_PATTERN), 0)
    )
    df = sample.select(F.xxhash64("doc_id", "text").alias("doc"), words.alias("own"))
    df = df.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(DRAWS_PER_DOC))))
    seed = F.xxhash64("doc", "draw")
    is_from_corpus = (F.col("draw") % 2 == 0) & (F.size("own") > 0)
    vocabulary = F.when(is_from_corpus, F.col("own"))
    vocabulary = vocabulary.otherwise(F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " "))
    phrase = F.concat_ws(
        " ", *[_seeded_choice(vocabulary, seed, f"word {i}") for i in range(4)]
    )
    phrases = df.select(seed.alias("seed"), F.lower(phrase).alias("phrase"))
    identifier = _generate_identifier(F.col("phrase"), F.col("seed"))
    random_key = _generate_random_key(F.col("seed"))
    labelled_tokens = F.stack(
        F.lit(2), identifier, F.lit(False), random_key, F.lit(True)
    )
    return phrases.select(labelled_tokens.alias("token", "is_random"))


def _seeded_choice(choices: Column, seed: Column, salt: str) -> Column:
    return choices[F.pmod(F.hash(seed, F.lit(salt)), F.size(choices))]


def _generate_identifier(phrase: Column, seed: Column) -> Column:
    number = F.pmod(seed, F.lit(100_000)).cast("string")
    styles = F.array(
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(F.initcap(phrase), " ", "-"),
        F.translate(F.upper(phrase), " ", "_"),
        F.translate(phrase, " ", ""),
        F.translate(phrase, " ", "_"),
        F.translate(F.concat_ws(" ", phrase, number), " ", "_"),
        F.translate(F.concat_ws(" ", number, phrase, F.reverse(number)), " ", "-"),
        F.translate(F.concat_ws(" ", number, phrase, F.reverse(number)), " ", "/"),
    )
    return _seeded_choice(styles, seed, "style")


def _generate_random_key(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.translate(F.base64(F.unhex(digest)), "=", "")
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        F.substring(digest, 1, 32),
        F.upper(F.substring(digest, 1, 32)),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _seeded_choice(encodings, seed, "encoding")
