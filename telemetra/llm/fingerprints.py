"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's
shingles. A text with fewer shingles has a sketch of them all, and its
figures are exact. Sketches of parts merge into the sketch of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.columns import let, text_of, words_of

SIZE = 256


def sketch(text: str | Column, k: int = SIZE, words: int = 5) -> Column:
    """The sketch of a text's shingles of ``words`` consecutive words.

    A shorter text is one shingle; one without words, or null, has an empty
    sketch.
    """
    def shingles(hashes: Column) -> Column:
        window = F.xxhash64(*(F.get(hashes, F.lit(0) + i) for i in range(words)))
        starts = F.sequence(F.lit(0), F.size(hashes) - words)
        several = F.transform(starts, lambda at: F.xxhash64(
            *(F.get(hashes, at + i) for i in range(words))))
        return (F.when(F.size(hashes) >= words, several)
                .when(F.size(hashes) > 0, F.array(window))
                .otherwise(F.array().cast("array<bigint>")))

    hashes = F.transform(words_of(text_of(text)), lambda word: F.xxhash64(word))
    return F.slice(F.sort_array(F.array_distinct(let(hashes, shingles))), 1, k)


def merge(left: Column, right: Column, k: int = SIZE) -> Column:
    """The sketch of everything that either sketch was taken of."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def resemblance(left: Column, right: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that both have, 0 to 1.

    Two texts without words are alike; one without words is like no other.
    """
    both = let(F.struct(merge(left, right, k).alias("all"), F.array_intersect(left, right).alias("common")),
               lambda s: F.size(F.array_intersect(s["all"], s["common"])) / F.size(s["all"]))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise(both)


def distinct_shingles(sketched: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketched, -1) / F.lit(2.0 ** 64)) + 0.5
    return (F.when(F.size(sketched) < k, F.size(sketched).cast("double"))
            .otherwise((k - 1) / F.greatest(share, F.lit(2.0 ** -64))))


def containment(part: Column, whole: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, 0 to 1."""
    common = resemblance(part, whole, k) * distinct_shingles(merge(part, whole, k), k)
    return (F.when(F.size(part) == 0, 1.0)
            .otherwise(F.least(common / distinct_shingles(part, k), F.lit(1.0))))


def as_text(sketched: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def compare_texts(docs: DataFrame, k: int = SIZE) -> DataFrame:
    """Fingerprints of each text and its edited text, and how like they are.

    Takes doc_id, text, edited_text and next_text; ``near_next`` is the
    likeness of the text to the next text. Works row by row, without a shuffle.
    """
    sketches = docs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), sketch("text", k).alias("own"),
        sketch("edited_text", k).alias("edited"), sketch("next_text", k).alias("next"))
    return sketches.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("edited"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("next"), k).alias("near_next"))
