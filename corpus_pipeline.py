"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` columns
and drop any others. The filters treat null and empty texts like any other; the mixing stage drops
them because they contribute no words. No stage truncates its input text, and every stage accepts
an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import mixing, packing, personal_data, simhash, toxicity
from broadsheet.llm.labelled import select_training_labels
from broadsheet.llm.queries import SOURCE_WEIGHTS
from broadsheet.llm.tables import read_corpus
from broadsheet.session import materialize_to_parquet

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents' training labels and drop those classified as toxic."""
    docs = docs.select(*COLUMNS)
    labels_df = select_training_labels(read_corpus(spark, sf_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels_df))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return _recompute_n_chars(personal_data.redact_personal_data(docs.select(*COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Upsampled documents keep their ``doc_id``."""
    return _recompute_n_chars(
        mixing.mix_documents(
            docs.select(*COLUMNS), mixing.cycling_weights(SOURCE_WEIGHTS)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token IDs and position in a sequence."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
