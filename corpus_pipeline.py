"""From raw documents to a training mixture: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the data directory containing its auxiliary tables.
All stages except the last preserve the input columns. See each stage's underlying operator for how
it handles nulls, empty and very long texts, ties and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from frostline.llm.decontamination import drop_contaminated
from frostline.llm.jaccard import drop_near_duplicates
from frostline.llm.mixing import mix_sources
from frostline.llm.pii.detector import fit_detector, redact_documents
from frostline.llm.pii.examples import generate_synthetic_examples
from frostline.llm.queries import QUALITY_THRESHOLD, TRAINING_MIX, fit_quality_scorer
from frostline.llm.tables import BENCHMARK, DOCUMENTS
from frostline.session import build_session
from frostline.sources.scratch import materialize, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null text or no words."""
    return docs.filter(fit_quality_scorer(spark, sf_dir) >= QUALITY_THRESHOLD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact_documents(
        docs, fit_detector(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to match the training mixture, labeling each copy with its epoch."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_pii),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each result in shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as materialize_stage:
        for _, stage in preprocessing_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "training-corpus")


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("result", help="new Parquet folder for the mixture")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
