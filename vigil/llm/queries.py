"""Each operator applied to the whole table it is meant for, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bpe import decode_ids, encode_texts
from vigil.llm.credentials import find_secrets
from vigil.llm.importance import select_by_importance
from vigil.llm.languages import identify_languages, learn_languages
from vigil.llm.licenses import find_licenses
from vigil.llm.near_texts import near_duplicate_texts
from vigil.llm.near_vectors import near_duplicate_vectors
from vigil.llm.nearest import nearest_neighbours
from vigil.llm.negatives import hard_negatives
from vigil.llm.packing import pack_documents
from vigil.llm.passages import remove_repeated_passages
from vigil.llm.urls import Rule, judge_urls, site_rule
from vigil.llm.whitening import whiten

SITES = (site_rule("allow", "com", "/"), site_rule("block", "example.com", "/en/"),
         site_rule("allow", "www.example.com", "/en/"), site_rule("block", "net", "/es/"),
         site_rule("block", "net", "/fr/"))
# Hosts with a word of their name that says what they are; for URLs that no site rule covers.
UNWANTED = Rule(None, "block", tuple(
    f"{before}{word}{after}+{path}" for word in ("spam", "pills", "casino", "porn", "warez")
    for before in ("", "+.", "+-") for after in ".-" for path in ("", "/*")))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words stand in earlier documents and a digest of those kept."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL; the longest site rule that fits decides."""
    rules = [*sorted(SITES, key=lambda r: -len(r.name)), UNWANTED]
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, default_vocabulary()).select("doc_id", "ids"), default_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        _sha256(F.col("decoded")).alias("decoded_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets of each kind, where they stand, and a digest of those found by pattern."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", number("assign"), number("access"), number("hex"),
        _sha256(joined(F.filter("secrets", lambda s: s.kind != "model"))).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def documents_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling selects, with their log weight."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return select_by_importance(docs, _table(spark, folder, "labels")).drop("text")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses that it names or quotes."""
    return find_licenses(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents in training sequences of several lengths."""
    return pack_documents(_table(spark, folder, "documents"), default_vocabulary())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its links to nearly equal vectors with its label, and the group they form."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of those that share nine tenths of their three-word shingles, link by link."""
    return near_duplicate_texts(_table(spark, folder, "documents").select("doc_id", "text"), size=3, percent=90)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight components with most variance, in standard deviations."""
    entry = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000)
    # NaN and infinity become NULL, and vectors with a NULL take no part
    finite = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x))
    vectors = _table(spark, folder, "embeddings").withColumn("embedding", finite)
    return whiten(vectors.select("vec_id", entry))


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, rows of other labels that score almost as high as its five best positives.

    One label in seven is moved on to the next, so that nearly equal vectors
    also stand on different sides.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    languages = learn_languages(docs.where("not held_out").select("text", "lang"))
    return identify_languages(docs.drop("lang"), languages).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), "score")
