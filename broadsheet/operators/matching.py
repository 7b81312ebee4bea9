"""Match articles against many phrases without a cross join.

A phrase matches if it is a literal substring of the title, description or content after both sides
are lowercased. Wildcards are not supported, and a match never spans two fields.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.text import TEXT_FIELDS
from broadsheet.operators import trigrams
from broadsheet.operators.joins import join_null_safe

# Approximate bytes of phrases per automaton. Together with MAX_BLOCKS, this bounds the total broadcast size.
BLOCK_BYTES = 2 << 20
MAX_BLOCKS = 8


def lowercase_search_fields() -> list[Column]:
    """Return the searchable text fields as lowercased columns."""
    return [F.lower(field) for field in TEXT_FIELDS]


def contains_phrase(phrase: Column, fields: Sequence[Column]) -> Column:
    """Check whether any of ``fields`` contains ``phrase``. Both must already be lowercased."""
    return reduce(operator.or_, (field.contains(phrase) for field in fields))


class PhraseMatcher:
    """Matches articles against the lowercased phrases in the ``needle`` column of ``phrases``.

    An Aho-Corasick automaton finds any number of phrases in a single pass over the text, with no
    shuffle. The phrases are sized up front and hash-partitioned into blocks of about
    ``block_bytes``, with one automaton per block. If that would exceed ``MAX_BLOCKS``, the phrases
    stay on the executors and are joined to the articles' trigrams instead.
    """

    def __init__(self, phrases: DataFrame, block_bytes: int = BLOCK_BYTES):
        distinct_phrases = self._needles = (
            phrases.select("needle").filter(F.length("needle") > 0).distinct()
        )
        num_blocks = (
            distinct_phrases.agg(F.sum(F.octet_length("needle"))).first()[0] or 0
        ) // block_bytes + 1
        block_ids = range(num_blocks if num_blocks <= MAX_BLOCKS else 0)
        blocks = (
            distinct_phrases.filter(
                F.pmod(F.xxhash64("needle"), F.lit(num_blocks)) == i
            )
            for i in block_ids
        )
        broadcast = phrases.sparkSession.sparkContext.broadcast
        self._blocks = [
            broadcast([row.needle for row in block.collect()]) for block in blocks
        ]

    def matches(self, articles: DataFrame) -> DataFrame:
        """Return one row per input row and matching phrase, with the phrase in ``needle``."""
        if not self._blocks:
            return self._joined(articles)
        block_matches = (
            articles.withColumn("_found", _find_matching_phrases(block))
            for block in self._blocks
        )
        # Use explode_outer so Spark does not infer a filter that would run the automaton a second time.
        exploded_dfs = [
            df.select(*articles.columns, F.explode_outer("_found").alias("needle"))
            for df in block_matches
        ]
        return reduce(lambda acc, df: acc.union(df), exploded_dfs).filter(
            F.col("needle").isNotNull()
        )

    def shortlist(self, articles: DataFrame) -> DataFrame:
        """Prefilter articles using the automata, if any. Never shuffles, so it is suitable for streaming."""
        if not self._blocks:
            return articles
        return articles.filter(
            reduce(
                operator.or_,
                (F.size(_find_matching_phrases(block)) > 0 for block in self._blocks),
            )
        )

    def _joined(self, articles: DataFrame) -> DataFrame:
        hashed_df = articles.withColumn("_address", F.xxhash64(*TEXT_FIELDS))
        single_batch_df = hashed_df.withColumn(
            "batch_date", F.date_from_unix_date(F.lit(0))
        )
        postings = trigrams.build_postings(single_batch_df, F.col("_address"))
        candidates = trigrams.candidates(postings, self._needles).select(
            "needle", F.col("address").alias("_address")
        )
        joined_df = join_null_safe(hashed_df, candidates, ["_address"]).drop("_address")
        return joined_df.filter(
            contains_phrase(F.col("needle"), lowercase_search_fields())
        )


def _find_matching_phrases(phrases: Broadcast) -> Column:
    """Return an array column of the broadcast phrases that match each row."""

    @F.arrow_udf("array<string>")
    def find(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in phrases.value:
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        scan = automaton.iter if phrases.value else lambda text: ()
        for fields in batches:
            rows = zip(
                *(
                    field.fill_null("").to_numpy(zero_copy_only=False)
                    for field in fields
                )
            )
            matches = [
                list({phrase for text in texts for _, phrase in scan(text)})
                for texts in rows
            ]
            yield pa.array(matches, pa.list_(pa.string()))

    return find(*lowercase_search_fields())
