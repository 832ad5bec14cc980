"""The corpus operators applied to the stored tables, with production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.llm import warc
from tallyframe.llm.bpe import decode, encode
from tallyframe.llm.centroids import cluster
from tallyframe.llm.conversation_repair import COSTS, CUT_OFF, repair
from tallyframe.llm.decontamination import find_leaks
from tallyframe.llm.importance import resample
from tallyframe.llm.language_id import identify, train
from tallyframe.llm.ngram_ratio import count_buckets, log_ratio, may_be_among, trusted_ids
from tallyframe.llm.packing import pack
from tallyframe.llm.quality_rules import judge, measure, thresholds
from tallyframe.llm.repeats import remove_repeats
from tallyframe.llm.sharding import group_key, shard_by_size
from tallyframe.llm.simhash import near_duplicates
from tallyframe.llm.staging import stored
from tallyframe.llm.url_rules import Rule, declared_links, judge_urls
from tallyframe.sources.tables import read_table

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes; equal texts lie next to each other."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        group_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    placed = shard_by_size(rows, F.col("key"), F.col("size"), 40)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or through its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES, declared_links(pages)).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, one row for each document and passage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", "leak.item_id", "leak.share")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, normalised to one gzip member per record, and read back by index."""
    from tallyframe.session import scratch_path

    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{path}/streams", date="2024-01-01T00:00:00Z")
    records = warc.read_records(warc.normalise_archives(spark, f"{path}/streams", path))
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type",
        F.when(revisit, page("refers_to")).alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trees = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees).select("doc_id", "held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2,048-token training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer, capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _trusted_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratios of trusted over raw n-grams: the documents with the ids in ``trusted`` against all documents."""
    likely = docs.where(may_be_among(trusted)(F.col("doc_id")))
    return log_ratio(count_buckets(likely.join(trusted, "doc_id", "left_semi")), count_buckets(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept.

    A quarter of the trusted documents is left out of the ratio and sets its thresholds.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = trusted_ids(read_table(spark, data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    ratio = _trusted_ratio(docs, trusted.where(~held_out))
    measured = stored(measure(docs, ratio), "measured")
    judged = judge(measured, *thresholds(measured.join(trusted.where(held_out), "doc_id", "left_semi")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """85% of the documents, drawn by how much they read like trusted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = trusted_ids(read_table(spark, data_dir, "labels"))
    return resample(docs, _trusted_ratio(docs, trusted), 0.85)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components in 8 clusters, in steps of 1/1024, with the spread of each cluster and of all."""
    x = F.col("embedding")
    whole = (F.size(x) == 64) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(x, lambda v: F.floor(v.cast("double") * 1024))
    vectors = read_table(spark, data_dir, "embeddings").where(whole).select("vec_id", steps.alias("steps"))
    first = vectors.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "steps").limit(8).collect()
    if not first:
        first = [(None, [0] * 64)]
    found, centroids = cluster(vectors, [row[1] for row in first], 10, id="vec_id", vector="steps")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return found.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they give again."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    digests = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cost, edits and digest of its repair.

    ``turns`` has columns conv_id, turn, role and text. A digest reads one text after another, so each conversation is
    read by one task; only one of its turns is held at a time.
    """
    edits = repair(turns, conversation="conv_id", turn="turn", role="role", text="text")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([turns.schema["conv_id"], *(StructField(c, LongType()) for c in counts), *(StructField(c, StringType()) for c in ("audit", "repaired_sha256"))])

    def summary(conversation, edits: Iterator[dict]) -> dict:
        found, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
        last = before = None
        between = ""
        for edit in edits:
            audit.append(edit["edit"])
            found["cost"] += COSTS[edit["edit"]] + (CUT_OFF if edit["fault"] == "truncated" and edit["edit"] != "D" else 0)
            if edit["edit"] != "D":
                digest.update(f"{between}{edit['role']}:{edit['text']}".encode())
                between = "\n"
            if edit["edit"] == "I":
                continue
            if edit["fault"]:
                found[edit["fault"]] += 1
            initial = edit["was"][:1]
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if edit["turn"] is not None and edit["turn"] != last:
                found["gaps"] += 0 if last is None else edit["turn"] - last - 1
                last = edit["turn"]
        return {"conv_id": conversation, **found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        for conversation, own in groupby(rows, itemgetter("conversation")):
            yield pa.RecordBatch.from_pylist([summary(conversation, own)], to_arrow_schema(schema))

    return edits.repartition("conversation").sortWithinPartitions("conversation", "place", "step").mapInArrow(of, schema)
