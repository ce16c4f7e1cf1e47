"""From raw documents to training tokens: the stages of ``tripstrata.llm`` in order.

Every stage takes a session, the documents that the stage before it kept, and the folder with the
``labels`` and ``benchmark`` tables. All but the last return documents with their columns unchanged.
Null and empty texts pass the filters and become a lone end id; no documents give no rows.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tripstrata.llm import (
    decontamination,
    mixing,
    near_duplicates,
    token_shards,
    toxicity,
)
from tripstrata.llm.frames import store
from tripstrata.llm.queries import pack_and_verify, read_table

log = logging.getLogger(__name__)

_MAX_REPORTED_SOURCES = 100


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and drop the documents it flags as toxic.

    Nothing is dropped if there are no labels. Identical texts get the same prediction, so duplicate
    rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the lowest id, even if that id repeats."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Duplicate rows are kept or dropped together. Nothing is dropped if the benchmark is empty.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: mixing.Weights | None = None,
    keep: float = 0.8,
) -> DataFrame:
    """Downsample the sources to their target ``weights`` and interleave them throughout the output.

    The default weights are the most uniform ones that retain a fraction ``keep`` of the documents. Null
    counts as a source, each duplicate row gets its own position, and deadline ties are broken by source name.
    """
    return mixing.mix_sources(
        docs, mixing.capped_weights(docs, keep) if weights is None else weights
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write the token ids in mix order, read them back, and return each document's position and checksum.

    The mix order has no ties, and duplicate rows are all written.
    """
    return pack_and_verify(docs, token_shards.stored_order(), token_folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    weights: mixing.Weights | None = None,
    keep: float = 0.8,
) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each result under ``spark.checkpoint.dir``.

    The token store is also written there unless ``token_folder`` specifies a new directory. ``weights`` and
    ``keep`` are passed to ``mix_sources``. The sources that lose the most documents in mixing are logged at INFO.
    """
    stage_options = {
        "mixing": {"weights": weights, "keep": keep},
        "token_output": {"token_folder": token_folder},
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        input_docs = docs
        docs = store(stage(spark, docs, sf_dir, **stage_options.get(name, {})), name)
        if name == "mixing" and log.isEnabledFor(logging.INFO):
            drop_counts = (
                mixing.left_out(input_docs, docs)
                .filter("left_out > 0")
                .orderBy("left_out", ascending=False)
            )
            for row in drop_counts.take(_MAX_REPORTED_SOURCES):
                log.info(
                    "The mix leaves out %d of the %d documents of %s",
                    row.left_out,
                    row.documents,
                    row.source,
                )
    return docs
