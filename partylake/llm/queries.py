"""Jobs of the text operators over whole tables, each taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.llm import (alignment, chat, decontaminate, lines, mixing, neardup, nearvec, personal, phrases, quality, repeats, rows,
                           topk, warc)
from partylake.session import new_work_dir
from partylake.sources.sinks import stored
from partylake.sources.tables import read_table


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, base_dir, "documents")
    sized = stored(docs.select("doc_id", "source", F.size(rows.words(F.col("text"))).alias("size")), "sizes")
    mixed = mixing.mix(sized, F.col("size"), F.col("source"), F.xxhash64(F.lit(20), F.col("doc_id")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of three or more lines that appeared earlier."""
    return lines.dedup_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations as chat texts and digests what is read back from them."""
    formatted = chat.format_chat(chat.canonical_turns(conversations, "conv_id")).drop("turns")
    read = formatted.withColumn("turns", chat.read_chat(F.col("formatted"))) \
        .withColumn("learnt", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages, reads every record back and reports its full payload's size and digest."""
    index = stored(warc.write_archives(read_table(spark, base_dir, "pages"), new_work_dir(spark, "warc")), "warc_index")
    read = stored(warc.read_records(index).select(
        "page_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), "warc_records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = read.where("record_type = 'response'").select(*columns)
    originals = whole.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    again = read.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to")
    return whole.unionByName(again.select(*columns))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document; documents of the held-out third lend no labels to the model."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.learn_quality(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontaminate.decontaminate(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                                        read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", (F.size("item_ids") == 0).alias("kept"), "item_ids")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, against all vectors."""
    vectors = stored(read_table(spark, base_dir, "embeddings")
                          .select("vec_id", topk.integer_vector(F.col("embedding")).alias("v")), "vectors")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups documents that agree in 85 of 100 three-word shingles, directly or through others."""
    found = neardup.near_duplicates(read_table(spark, base_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(F.col("text"), personal.learn_tagger(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found.base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", *counts, F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans"))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occurred before."""
    left = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return phrases.collocations(read_table(spark, base_dir, "documents"))


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups embeddings with a cosine of 0.95 or more, directly or through others."""
    found = nearvec.near_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("v")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    return alignment.align_tokens(read_table(spark, base_dir, "documents"))
