"""Tests for chat rendering. All chat turns are synthetic."""

from collections import defaultdict

from hallscope.llm.chat import render_dialogues_per_speaker
from hallscope.llm.queries import chat_perspectives


def collect_rotated_perspectives(spark, rows, **options):
    input_df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    colliding_columns_df = input_df.selectExpr(
        "*", "1 AS me", "2 AS speaker", "3 AS part", "4 AS turns"
    )
    return sorted(
        render_dialogues_per_speaker(colliding_columns_df, **options).collect(),
        key=lambda row: row.part,
    )


def get_loss_span_texts(row):
    return [
        row.text[start:end].removesuffix("<|im_end|>") for start, end in row.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann Lee", "Hi 🙂"),
        (1, 2, "bo", "Yo"),
        (1, 3, "cy", "Hey"),
    ]
    perspectives = {
        row.perspective: row
        for row in collect_rotated_perspectives(
            spark, [*rows, (1, 4, "bo", "Bye")][::-1]
        )
    }
    assert perspectives["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert (
        perspectives["bo"].turn_mask == [False, False, True, False, True]
        and perspectives["bo"].n_loss_chars == 25
    )
    expected = {"Ann Lee": ["Hi 🙂"], "bo": ["Yo", "Bye"], "cy": ["Hey"]}
    assert {
        speaker: get_loss_span_texts(row) for speaker, row in perspectives.items()
    } == expected


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "x" * 300_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
        (1, 1, "a", None),
    ]
    rows += [
        (1, 2, None, "<|im_end|>"),
        (1, 3, " ", ""),
        (2, 0, "system", "alone"),
        (None, 0, "b", long_text),
    ]
    perspectives = {
        (row.conv_id, row.perspective): row
        for row in collect_rotated_perspectives(spark, rows)
    }
    expected = {
        (1, "a"): ["y", "z", "", "last"],
        (2, None): [],
        (None, "b"): [long_text],
    }
    assert {
        key: get_loss_span_texts(row) for key, row in perspectives.items()
    } == expected
    assert (
        "<|im_start|>user\n< |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
        in perspectives[1, "a"].text
    )
    assert collect_rotated_perspectives(spark, []) == []


def test_split_dialogue_parts_concatenate_to_full_dialogue(spark, tiny_tasks):
    rows = [
        (conv_id, n // 3 if n < 35 else None, "abc"[n % 3], f"t{n}")
        for conv_id in (1, None)
        for n in range(40)
    ]
    rows += [(1, 0, "early", "once"), (1, 0, "early", "once"), (2, 0, "a", "short")]
    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for row in collect_rotated_perspectives(spark, rows, max_turns=7):
        assert row.n_turns <= 7
        texts[row.conv_id, row.perspective] += row.text
        loss_texts[row.conv_id, row.perspective] += get_loss_span_texts(row)
    expected = {
        (row.conv_id, row.perspective): (row.text, get_loss_span_texts(row))
        for row in collect_rotated_perspectives(spark, rows)
    }
    assert {key: (texts[key], loss_texts[key]) for key in texts} == expected


def test_query_emits_one_loss_span_per_turn_without_python_udfs(spark, small_data):
    expected = defaultdict(list)
    for turn in sorted(
        spark.read.parquet(f"{small_data}/conversations.parquet")
        .filter("role != 'system'")
        .collect()
    ):
        expected[turn.conv_id, turn.role].append(turn.text)
    result_df = chat_perspectives(spark, small_data)
    assert {
        (row.conv_id, row.perspective): get_loss_span_texts(row)
        for row in result_df.collect()
    } == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
