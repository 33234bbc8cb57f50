"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Intermediate results are written to shared storage and read back by
the next stage, so losing an executor only reruns tasks of the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from epitally.llm.jaccard import JaccardJoin
from epitally.llm.personal_data import PersonalDataFinder
from epitally.llm.quality import QualityRules
from epitally.llm.queries import TOKENIZER_FILE, TRAINING_MIX, read_table
from epitally.llm.tokenizing import PieceTokenizer
from epitally.llm.workspace import Workspace, materialize
from epitally.session import start_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language."""
    return QualityRules().filtered(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return JaccardJoin().deduplicated(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. No documents are dropped."""
    return _with_lengths(PersonalDataFinder().redacted(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to meet each source's budget. Copies keep the original document id."""
    return _with_lengths(TRAINING_MIX.mixed(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of `docs`, returning `doc_id`, `lang`, `source`, `token_ids` and `n_tokens`."""
    encoded = PieceTokenizer.from_file(TOKENIZER_FILE).encode(
        docs, keep=("doc_id", "lang", "source")
    )
    return encoded.withColumn("n_tokens", array_size("token_ids").cast("long"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`. Only the final stage's output is retained."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    options = parser.parse_args()
    run(start_session("corpus pipeline"), options.tables).write.parquet(options.output)
