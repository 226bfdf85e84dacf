"""Tests for cleanup of intermediate results in the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from ordermill.sources.scratch import materialize_with_cleanup, materialize


def stored(rows) -> bool:
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def test_cleanup_deletes_intermediates_and_keeps_inputs_and_result(spark):
    input_df = materialize(spark.range(5))
    intermediates = []

    def build_inner():
        intermediates.append(materialize(input_df.filter("id > 0")))
        return intermediates[0].filter("id > 1")

    def build_outer():
        intermediates.append(materialize_with_cleanup(build_inner))
        assert [stored(df) for df in intermediates] == [False, True]
        return intermediates[1].filter("id > 2")

    result = materialize_with_cleanup(build_outer)
    assert sorted(result.collect()) == [(3,), (4,)]
    assert stored(input_df) and not any(map(stored, intermediates))


def test_failed_build_cleans_up_without_affecting_later_results(spark):
    intermediates = []

    def build_and_fail():
        intermediates.append(materialize(spark.range(5)))
        raise OSError("power cut")

    with pytest.raises(OSError, match="power cut"):
        materialize_with_cleanup(build_and_fail)
    assert not stored(intermediates[0]) and stored(materialize(spark.range(5)))
