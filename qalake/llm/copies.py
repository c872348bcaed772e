"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text without its ASCII white space is cut where its own content says so: at the first sentence end
after 512 characters.  Every chunk gets an identifier, and the chunk store proves that no two
different chunks share one.  From then on a document is its recipe, the ordered list of its chunks'
identifiers: equal recipes are equal texts, and long documents need not move again.

Everything here is made of built-in functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalake.llm.graph import add_least
from qalake.session import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: 512 characters (or the rest), then up to 3,584 more until a sentence ends.
CHUNK = r"(?s).{1,512}+[^.!?]{0,3584}+[.!?]?"


def _chunked(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    bare = docs.select(
        F.col(id_column).alias("id"),
        F.char_length(text).cast("long").alias("size"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("bare"),
    )
    return bare.select("id", "size", "bare", F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)).alias("chunks"))


def _chunk_id(chunk, salt: int):
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def chunk_store(docs: DataFrame, salt: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every different chunk once: `chunk_id` (16 bytes) and `chunk`."""
    chunks = _chunked(docs, id_column, text_column).select(F.explode("chunks").alias("chunk"))
    return chunks.distinct().select(_chunk_id(F.col("chunk"), salt).alias("chunk_id"), "chunk")


def verified_salt(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> int:
    """The first salt under which no two different chunks of these documents share an identifier.

    That is the first one tried unless somebody crafted texts against the hash.
    """
    salt = 0
    while True:
        users = chunk_store(docs, salt, id_column, text_column).groupBy("chunk_id").count()
        if users.agg(F.max("count")).first()[0] in (None, 1):
            return salt
        salt += 1


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are equal but for ASCII white space and choose the one that stays.

    Returns a row per input row: `id_column`, `keep_id` (the id of the row that stays),
    `group_size`, `kept` and `text_sha256` (of the text without white space).  The longest original
    text stays, then the smallest id; a null id comes last, and of rows that repeat an id and text
    one stays.  Null texts count as empty, and empty texts equal each other.  Other columns of the
    input are not carried, so they may have any names.
    """
    salt = verified_salt(docs, id_column, text_column)
    recipes = _chunked(docs, id_column, text_column).select(
        "id",
        "size",
        F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
        F.transform("chunks", lambda chunk: _chunk_id(chunk, salt)).alias("recipe"),
        F.monotonically_increasing_id().alias("row"),
    )
    recipes = stored(recipes, "recipes")
    order = F.struct((-F.col("size")).alias("size"), F.col("id").isNull().alias("none"), "id", "row")
    return add_least(recipes, "recipe", order, F.col("row")).select(
        F.col("id").alias(id_column),
        F.col("least.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("least.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that `find_copies` keeps, with all their columns.

    Rows are told apart by their id: those that repeat the id of a kept row stay with it.
    """
    kept = find_copies(docs, id_column, text_column).where("kept").select(F.col(id_column).alias("__kept")).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(kept["__kept"]), "left_semi")
