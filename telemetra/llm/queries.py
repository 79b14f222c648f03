"""The text operators over whole tables: each query takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    collocations, divergence, extraction, mixing, neighbours, packing, quality, simhash, substrings, toxicity,
    urls)
from telemetra.sources.tables import read_table

SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Score from which a document counts as toxic.
TOXIC = 0.7


def judge_page_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, urls.rules_frame(spark, SITE_RULES)).drop("url")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixed corpus takes."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"))
    planned = mixing.plan_copies(docs)
    return planned.select("doc_id", "size", "source_size", "target",
                          (planned["copies"] * planned["size"]).alias("taken"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents by SimHash fingerprints at most 4 bits apart."""
    groups = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), packing.vocabulary_path())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def learnt_from(doc_id: Column) -> Column:
    """Two thirds of the documents, whose labels may be learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def toxicity_network(spark: SparkSession, sf_dir: str) -> toxicity.Network:
    """The network trained on the labels that may be learnt from."""
    labels = read_table(spark, sf_dir, "labels").where(learnt_from(F.col("doc_id")))
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scores = toxicity.score_texts(docs, toxicity_network(spark, sf_dir), "doc_id")
    return scores.select("doc_id", (~learnt_from(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words seen in earlier ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).drop("text")


def extract_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(read_table(spark, sf_dir, "pages"))


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep closest company."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.audit(read_table(spark, sf_dir, "documents"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, their hosts' record included."""
    return quality.judge(read_table(spark, sf_dir, "documents")).drop("n_lines")
