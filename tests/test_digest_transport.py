"""Tests that stored rows are repartitioned without shuffling their running digests. The texts are synthetic."""

import random

import pytest
from broadsheet.queries import loading
from broadsheet.session import temporary_settings
from tests import feed
from tests.compare import collect_rows
from tests.plans import collect_stage_metrics


def test_layout_for_write_does_not_shuffle_digests(spark, tmp_path):
    data_dir = feed.write(tmp_path, {"articles": feed.make_incompressible_pages()})
    months = []
    metrics = collect_stage_metrics(
        spark,
        lambda: months.extend(collect_rows(loading.layout_for_write(spark, data_dir))),
    )
    assert [month[:3] for month in months] == [("2024", "01", 400)]
    assert metrics["shuffled"] < 4_000_000
