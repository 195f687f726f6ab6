"""The operators applied to whole tables: ``(spark, folder) -> DataFrame``.

``folder`` holds the Parquet tables ``documents``, ``embeddings``, ``pages``
and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import captures, chat, records, token_files
from sluice.llm.exact_duplicates import exact_duplicates
from sluice.llm.mixing import mixture
from sluice.llm.negatives import hard_negatives
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.packing import packed_sequences
from sluice.llm.quality import text_quality
from sluice.llm.repeats import without_repeats
from sluice.llm.runs import collapsed_runs
from sluice.llm.tables import stored
from sluice.llm.vectors import near_duplicate_vectors
from sluice.workspace import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by similarity of their sets of four successive words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=80)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by identical text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with weights 5, 2, 1 takes each document."""
    return mixture(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_sequences(_table(spark, folder, "documents"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and tell what the files hold."""
    files = new_folder(spark, "records")
    records.write_records(_table(spark, folder, "documents"), files)
    index = stored(records.record_index(spark, files), "record-index")
    found = records.token_starts(index).join(records.read_checksums(spark, files, index), ["file", "offset"])
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of all documents under a model of the trusted ones, and which to keep."""
    return text_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and tell what each capture in them is."""
    files = new_folder(spark, "archives")
    captures.write_archives(_table(spark, folder, "pages"), files)
    found = captures.transactions(captures.read_records(spark, files), "type", "payload_bytes", "payload_digest", "fields")
    told = F.col("metadata.fields")
    return found.select(
        told["page"].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        told["duplicate-of"].cast("long").alias("refers_to"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files and count the tokens between separators."""
    files, docs = new_folder(spark, "tokens"), _table(spark, folder, "documents")
    token_files.write_token_file(docs, files)
    counts = token_files.document_lengths(spark, files).withColumn("part", F.regexp_extract("file", r"^part-(\d+)", 1).cast("long"))
    return counts.join(token_files.document_places(docs), ["part", "document"]).select("doc_id", "file", "start", "n_tokens")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by a cosine of at least 0.9."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur again."""
    return without_repeats(_table(spark, folder, "documents")).drop("kept_text")


def _more_repetitive(best: Column, run: Column) -> Column:
    """Of equally repetitive runs the first one stays; fractions are compared as whole numbers."""
    return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)


def periodic_documents(docs: DataFrame) -> DataFrame:
    """The runs of each document: their number, the most repetitive one, and digests of all and of the text without them."""
    line = F.transform("runs", lambda x: F.concat_ws(",", x.start, x.length, x.period))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    found = collapsed_runs(docs).withColumn("best", F.reduce("runs", none, _more_repetitive))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def hard_negative_vectors(vectors: DataFrame) -> DataFrame:
    """Hard negatives of one vector in a hundred, for vectors of whole numbers."""
    found = hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return found.withColumns({x: F.col(x).cast("long") for x in ("positive_score", "negative_score")})


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Write all chats as training examples and tell what the files hold."""
    files = new_folder(turns.sparkSession, "examples")
    chat.write_examples(chat.reply_examples(turns), files)
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return chat.read_chats(turns.sparkSession, files).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
