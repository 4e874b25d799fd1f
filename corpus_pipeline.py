"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes all of ``docs``. Stages preserve the input columns and return an empty DataFrame for empty
input. See the operator docstrings for the handling of nulls, long texts, ties and duplicate rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from panelgrade.llm.decontamination import drop_contaminated
from panelgrade.llm.mixing import mix_sources
from panelgrade.llm.near_dedup import drop_near_duplicates
from panelgrade.llm.quality import QualityTrainer, drop_low_quality
from panelgrade.llm.queries import N_SHARDS, MIX_CONFIG
from panelgrade.llm.sharding import text_group_key, with_shards, write_shards
from panelgrade.session import job_session, scratch_space, make_work_path
from panelgrade.sources.inputs import read_parquet, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below 0.5.

    All documents are kept if there are no labels. Null and empty texts get the intercept's score.
    """
    return drop_low_quality(
        docs, QualityTrainer().fit(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Exact duplicate rows are also deduplicated. Texts with no words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the shard and slot columns for every row, including duplicates."""
    return with_shards(docs, N_SHARDS, text_group_key())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = make_work_path(spark, name)
        with scratch_space(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_dir)
        docs = read_parquet(spark, result.schema, stage_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    with job_session("corpus pipeline") as spark:
        write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
