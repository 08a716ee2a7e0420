"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing, sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
written as Parquet to the shared checkpoint directory and read back as the next stage's ``docs``. Every stage except
the last preserves its input columns, regardless of their names. Texts of any length are read in full, and
empty input produces empty output.

    spark-submit corpus_pipeline.py <corpus directory> <new output directory for the shards>
"""

import sys
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout import start_session
from tieout.llm.decontamination import decontaminate
from tieout.llm.jaccard_join import drop_near_duplicates
from tieout.llm.language_filter import keep_labelled_languages
from tieout.llm.mixing import mix_sources
from tieout.llm.queries import N_SHARDS, MIX_CONFIG, read_table
from tieout.llm.scratch import materialize
from tieout.llm.sharding import shard_documents, write_shards
from tieout.sources.files import SharedPath
from tieout.sources.scratch import new_scratch_path, get_shared_dir, short_lived_scratch


def _nest_as_doc_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct so that an operator's output columns cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("doc"), "text")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages labelled in ``lang``.

    Each text is compared with labelled texts of similar length in its closest language, and is kept if there are
    too few of those to decide. Empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    return keep_labelled_languages(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% Jaccard similarity of five-word shingles, keeping the lowest id per group.

    Duplicate rows are removed too. Null and empty texts match nothing, so they are all kept. Null ids sort last.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item.

    The whole document is dropped because the text around a question often contains its answer. Null and empty
    texts are kept, and duplicate rows are kept or dropped together.
    """
    flagged_df = decontaminate(
        _nest_as_doc_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents to meet each source's budget, and recompute ``n_chars``.

    Texts that are null or contain no words add nothing to a budget and are dropped. A null source is treated like
    any other source, and duplicate rows count as separate documents.
    """
    mixed_df = mix_sources(
        docs.select(
            F.struct("*").dropFields("text").alias("doc"), "doc_id", "source", "text"
        ),
        MIX_CONFIG,
    )
    flattened_df = mixed_df.select("doc.*", "text").withColumn(
        "n_chars", F.length("text")
    )
    return flattened_df.to(docs.schema.toNullable())


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    All rows are kept. Null text is treated as empty, and identical texts get the same shard but different slots.
    """
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table, deleting each stage's output once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    shared_dir = SharedPath(spark, get_shared_dir(spark))
    with ExitStack() as pipeline_cleanup:
        previous_cleanup = ExitStack()
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            current_cleanup, path = pipeline_cleanup.enter_context(
                ExitStack()
            ), new_scratch_path(spark)
            if stage_number < len(STAGES):
                path = str(
                    current_cleanup.enter_context(
                        shared_dir.temporary_folder(f"tieout-{name}")
                    )
                    / "docs"
                )
            with previous_cleanup, short_lived_scratch(spark):
                docs = materialize(stage(spark, docs, sf_dir), path)
            previous_cleanup = current_cleanup
    return docs


if __name__ == "__main__":
    corpus_dir, shards_dir = sys.argv[1:]
    write_shards(run(start_session(), corpus_dir), shards_dir)
