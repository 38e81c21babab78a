"""Remove lines that many documents share, such as menus, notices and licences.

Every line is reduced to a key (white space stripped at both ends, A-Z
lower-cased) and hashed.  Spark counts the documents per hash.  A key found in
enough documents keeps its lines in one document only, the one with the
largest id.  What moves between machines are hashes and positions; the texts
move once, to meet the positions that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.shared import keep

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; `lower` does that for plain ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def _key(line: Column) -> Column:
    return _lower_ascii(F.btrim(line, F.lit(_SPACE)))


def _hash(key: Column) -> Column:
    """128 bits, so that two different lines never meet in any corpus."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """`docs` with shared lines cut from the text, plus `n_lines` and `n_dropped`.

    A null or empty text is one empty line and becomes an empty text.  A text
    without shared lines is returned as it was.  Rows that repeat an id each
    count as a document.  A null id is smaller than every other.  Columns of
    `docs` named n_lines or n_dropped are replaced; other columns stay.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("version"),
                        F.transform(_lines(F.col(text_col)), _key).alias("keys"))
    long_enough = lambda key: F.char_length(key) >= min_chars

    once = keyed.select("id", F.explode(F.array_distinct(F.filter("keys", long_enough))).alias("key"))
    # Kept, so that the join below has plain inputs, and Spark can split a line that very many share.
    shared = keep(once.select("id", _hash(F.col("key")).alias("h")).select("id", "h.a", "h.b")
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
                  .filter(F.col("n") >= min_documents).drop("n"))

    placed = (keyed.select("id", "version", F.posexplode("keys").alias("at", "key"))
              .filter(long_enough(F.col("key")))
              .select("id", "version", "at", _hash(F.col("key")).alias("h"))
              .select("id", "version", "at", "h.a", "h.b"))
    lost = (placed.join(shared, ["a", "b"])
            .filter(~F.col("id").eqNullSafe(F.col("keeper"))))
    return _without(docs, lost, id_col, text_col)


def _without(docs: DataFrame, lost: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Put the texts together again from the lines whose position is not in `lost`."""
    cuts = (lost.withColumnsRenamed({"id": "__id", "version": "__version"})
            .groupBy("__id", "__version").agg(F.collect_set("at").alias("__cut")))
    same = (F.col(id_col).eqNullSafe(F.col("__id"))
            & (F.xxhash64(F.col(text_col)) == F.col("__version")))
    joined = docs.join(cuts, same, "left").drop("__id", "__version").withColumn("__lines", _lines(F.col(text_col)))
    lines, cut = F.col("__lines"), F.col("__cut")
    # All positions less the cut ones, found by hash: linear in the text's lines.
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    text = F.when(cut.isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(kept)
    return joined.withColumns({
        text_col: text,
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("__cut"), F.lit(0)).cast("long"),
    }).drop("__cut", "__lines")
