"""Queries that run the corpus operators with their production parameters.

Each query takes a Spark session and a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables.
Queries that write data use a new directory under ``spark.checkpoint.dir``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import (
    alignment,
    collocations,
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    search,
    secret_scan,
    sharding,
    token_counts,
    token_shards,
    toxicity,
)
from tripstrata.llm.batches import to_utf8_bytes
from tripstrata.llm.frames import store
from tripstrata.sources.workspace import checkpoint_df, new_workspace

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 2048
END_ID = 2
SHARDS = 16
QUERY_EVERY = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, which other tools can reproduce. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _array_checksum(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, 3)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pack_and_verify(
    docs: DataFrame, order_by: Sequence[Column | str], path: str | None = None
) -> DataFrame:
    """Write token shards, then read them back and return each document's offset, token count and checksum."""
    spark = docs.sparkSession
    path = path or new_workspace(spark, "tokens")
    token_shards.write_token_shards(
        docs, path, token_shards.tokenizer_file(TOKENIZER), END_ID, order_by
    )
    log.info("Stored the token ids in %s", path)
    stored_docs = token_shards.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards in ``doc_id`` order and return each document's offset, token count and checksum."""
    return pack_and_verify(read_table(spark, data_dir, "documents"), ["doc_id"])


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the labels of the ``held_out`` fifth from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def schedule_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the most balanced source mix that uses 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    weights = mixing.capped_weights(docs)
    scheduled = mixing.schedule_sources(docs, weights)
    return scheduled.select(
        "doc_id", "source", "block", "release", "deadline", "slot", "position", "in_mix"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every 50th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    path = new_workspace(spark, "index")
    search.build_index(docs, path)
    queries = docs.filter(F.col("doc_id") % QUERY_EVERY == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search_index(queries, path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, and report its shard after resharding to 17."""
    docs = read_table(spark, data_dir, "documents")
    size = F.length(to_utf8_bytes()).cast("long") + 1
    doc_metadata = docs.select(
        "doc_id", size.alias("size"), F.crc32(to_utf8_bytes()).alias("text_crc32")
    )
    assignments = sharding.assign_shards(
        checkpoint_df(doc_metadata), SHARDS, identity=["text_crc32", "size"]
    )
    new_shard = sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and checksum of the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _array_checksum(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and an overall ``toxic`` flag.

    The classifier chain is trained without the labels of the ``held_out`` fifth.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "text"
    )
    chain = toxicity.fit_toxicity_chain(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    return (
        toxicity.score_toxicity(docs, chain)
        .drop("text")
        .withColumnRenamed("rejected", "toxic")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, linking documents that share 75% of their five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials and return counts and a checksum for the base rules, plus all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return secret_scan.scan_versions(docs, new_workspace(spark, "ledger")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _array_checksum(format_spans(filter_findings(*base_kinds))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("findings")), ",").alias("spans"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, token_shards.tokenizer_file(TOKENIZER))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    return collocations.rank_collocations(
        collocations.count_phrases(read_table(spark, data_dir, "documents"))
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score the aligned token id pairs by corpus frequency."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    count_cols = ("n_a", "n_b", "n_groups")
    tokenizer_files = map(token_shards.tokenizer_file, ALIGNED_TOKENIZERS)
    groups = alignment.align_tokens(
        docs, *tokenizer_files, columns=(*count_cols, "links", "notation")
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("notation", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    # doc_id may contain duplicates, so store the rows with a surrogate key to join on.
    row_id = F.monotonically_increasing_id().alias("row")
    aligned = store(
        groups.select(row_id, "doc_id", *count_cols, "links", digest), "alignment"
    )
    scored = aligned.drop("links").join(
        alignment.score_links(aligned, alignment.count_links(aligned), "row"), "row"
    )
    return scored.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )
