"""Storage for both running digests of batches of any size: each text is stored once, with four offsets per article."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.arguments import JobRejectedError
from broadsheet.operators.batches import get_batch_keys
from broadsheet.operators.digest_offsets import (
    MAX_WINDOW_ROWS,
    MEMBER_SCHEMA,
    OFFSET_COLUMNS,
    CHUNK_CHARS,
    rebuild_digests,
    rebuild_digest_chunks,
    with_offsets,
)
from broadsheet.operators.enrich import enrich
from broadsheet.operators.joins import join_null_safe, broadcast_if_small
from broadsheet.operators.projection import conform_to_schema
from broadsheet.schemas import LONG, build_schema
from broadsheet.session import checkpoint
from broadsheet.sources.raw_zone import RawZone

ROW = build_schema(
    [field for field in MEMBER_SCHEMA if field.name not in ("published_at", "url")],
    copies=LONG,
    **{
        offset: LONG
        for offset_pair in OFFSET_COLUMNS.values()
        for offset in offset_pair
    },
)


class DigestStore:
    """Digest storage backed by a ``RawZone``, which partitions and replaces rows by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.zone = RawZone(spark, path, schema=ROW)

    def write(
        self,
        articles: DataFrame,
        batches: DataFrame | None = None,
        max_rows: int = MAX_WINDOW_ROWS,
    ) -> None:
        """Write the digests for complete batches of ``articles``, overwriting earlier versions.

        Pass ``batches`` to list every batch to replace when some of them no longer have articles.
        """
        partition_columns = self.zone.make_room(articles).columns()
        members_df = conform_to_schema(enrich(articles), MEMBER_SCHEMA).withColumns(
            partition_columns
        )
        offsets_df = with_offsets(members_df, list(partition_columns), max_rows)
        self.zone.replace_batches(offsets_df, articles if batches is None else batches)

    def read(self) -> DataFrame:
        """Return one row per article, with its cleaned text, copy count and offsets."""
        return self.zone.read()

    def pieces(
        self, article_ids: DataFrame, digest_name: str, chunk_chars: int = CHUNK_CHARS
    ) -> DataFrame:
        """Return the named digest of each requested ``article_id`` as numbered ``text`` chunks, for any digest length."""
        if digest_name not in OFFSET_COLUMNS or chunk_chars < 1:
            raise JobRejectedError("bad_digest", (digest_name, chunk_chars))
        return rebuild_digest_chunks(*self._find(article_ids), digest_name, chunk_chars)

    def digests(self, article_ids: DataFrame) -> DataFrame:
        """Return both digests, unchunked, for each requested ``article_id`` found in the store."""
        return rebuild_digests(*self._find(article_ids))

    def _find(self, article_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the requested articles' full batches and their own rows. Text is read only from their buckets."""
        ids_df = broadcast_if_small(
            article_ids.select("article_id").dropna().distinct()
        )
        matched_df = checkpoint(
            join_null_safe(
                self.read().drop("article_clean"), ids_df, ["article_id"], "left_semi"
            )
        )
        return self.zone.read_batches(get_batch_keys(matched_df)), matched_df
