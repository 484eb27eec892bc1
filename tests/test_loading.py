"""Tests for the data store and its loader. All input files, including the corrupt ones, are synthetic."""

import os
from pathlib import Path

import pytest

from hallscope import Tables, plans
from tests.helpers import parse_date, collect_sorted_tuples

EXISTING_RESULT = (10, 1, 1, 1, parse_date("2026-03-01"), None, None, None, None)


def test_register_models(spark, awkward_data, tmp_path):
    first_run, second_run = (
        plans.register_models(spark, awkward_data, out_dir=tmp_path).collect()
        for _ in range(2)
    )
    new_model_counts = {
        row.model_name: row.n_records for row in first_run if row.is_new
    }
    assert new_model_counts == {"new": 1, "new ポポラン": 1, "of unknown hall": 1}
    assert all(
        row.model_id > 7 if row.is_new else row.model_id == row.given_model_id
        for row in first_run
    )
    assert len({row.model_id for row in first_run}) == len(first_run) == 9
    assert {(row.model_name, row.model_id) for row in first_run} == {
        (row.model_name, row.model_id) for row in second_run
    }
    assert not any(row.is_new for row in second_run)


def test_merge_model_aliases_only_changes_model(spark, awkward_data, tmp_path):
    plans.merge_model_aliases(spark, awkward_data, out_dir=tmp_path)
    before, after = (
        collect_sorted_tuples(
            tables["results"]
            .join(tables["models"], "model_id", "left")
            .drop("model_id")
        )
        for tables in (Tables(spark, awkward_data), Tables(spark, tmp_path))
    )
    aliases = {"other": "OTHER", "ポポラン𠮷": "ポポラン吉"}
    assert after == [(*row[:-1], aliases.get(row[-1], row[-1])) for row in before]
    with pytest.raises(FileExistsError):
        plans.merge_model_aliases(spark, awkward_data, out_dir=tmp_path)
