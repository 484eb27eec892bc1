"""Read and parse manufacturers' published JSON specs: odds per setting and payout constants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline_outer,
    lit,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from hallscope.functions import any_null
from hallscope.functions.text import get_json_field, to_decimal, parse_json_strict

SETTINGS = (1, 2, 3, 4, 5, 6)

# Column names mapped to their source JSON fields.
ODDS_FIELDS = {
    "bb_odds": "BB_RATE",
    "rb_odds": "RB_RATE",
    "total_odds": "TOTAL_RATE",
    "grape_odds": "GRAPE_RATE",
    "alone_bb_odds": "ALONE_BB_RATE",
    "alone_rb_odds": "ALONE_RB_RATE",
    "cherry_bb_odds": "CHERRY_BB_RATE",
    "cherry_rb_odds": "CHERRY_RB_RATE",
}
CONSTANT_FIELDS = {
    "pay_bb": "bb",
    "pay_rb": "rb",
    "pay_replay": "replay",
    "cherry_off": "cherryOff",
    "cherry_on": "cherryOn",
}

# Default medals per bonus and per spin for models without published constants.
DEFAULT_CONSTANTS = {
    "pay_bb": 240.0,
    "pay_rb": 95.0,
    "pay_replay": 0.4,
    "cherry_off": 0.06,
    "cherry_on": 0.04,
}


def read_spec_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``model_specs`` table from JSON files that map model names to their specs."""
    specs_by_model = parse_json_strict("value").try_cast("map<string, variant>")
    return (
        spark.read.text(path, wholetext=True)
        .select(explode(specs_by_model).alias("model_name", "figures"))
        .select("model_name", to_json("figures").alias("body"))
    )


def constants_or_default(constants_col: str = "constants") -> Column:
    """Return a model's payout constants, falling back to the defaults if none are published."""
    default = struct(
        *(lit(value).alias(name) for name, value in DEFAULT_CONSTANTS.items())
    )
    return coalesce(constants_col, default)


def _parse_setting(figures: Column, index: Column) -> Column:
    def get_string(field: str) -> Column:
        return try_variant_get(figures, f"$.{field}", "string")

    def parse_odds(field: str) -> Column:
        value = to_decimal(get_string(field), prefix="1/")
        return when(value > 1, value)

    setting = struct(
        (index + 1).alias("setting_no"),
        *(parse_odds(field).alias(name) for name, field in ODDS_FIELDS.items()),
        to_decimal(get_string("MACHINE_RATE"), suffix="%").alias("payout_pct"),
    )
    return when(figures.isNotNull(), setting)


def _with_usable_flag(setting: Column) -> Column:
    required_odds_sum = (
        setting["rb_odds"] + setting["total_odds"] + setting["grape_odds"]
    )
    return setting.withField("usable", required_odds_sum.isNotNull())


def _parse_constants(document: Column) -> Column:
    values = {
        name: get_json_field(document, f"$.grape_contents.{field}", "number")
        for name, field in CONSTANT_FIELDS.items()
    }
    is_complete = ~any_null(*values.values())
    return when(
        is_complete, struct(*(value.alias(name) for name, value in values.items()))
    )


def parse_specs(model_specs: DataFrame) -> DataFrame:
    """Return one row per model with ``settings``, an ordered array of six nullable structs, and ``constants``.

    A setting is ``usable`` for estimates if it has regular, total and grape odds. ``constants`` is
    null unless all five are present.
    """
    document = col("document")
    raw_settings = transform(
        lit([f"$['{setting_no}']" for setting_no in SETTINGS]),
        lambda path: get_json_field(document, path, "object"),
    )
    return model_specs.select(
        "model_name", parse_json_strict("body").alias("document")
    ).select(
        "model_name",
        transform(transform(raw_settings, _parse_setting), _with_usable_flag).alias(
            "settings"
        ),
        _parse_constants(document).alias("constants"),
    )


def get_published_settings(model_specs: DataFrame) -> DataFrame:
    """Return one typed row per model and published setting, each including the model's constants."""
    return (
        parse_specs(model_specs)
        .select("model_name", inline_outer("settings"), "constants.*")
        .filter(col("setting_no").isNotNull())
    )


def get_setting_probabilities(
    model_specs: DataFrame, setting_no: int, odds_col: str
) -> DataFrame:
    """Convert one setting's odds to a per-spin probability, ``chance``, for the models that publish them."""
    return (
        get_published_settings(model_specs)
        .filter((col("setting_no") == setting_no) & col(odds_col).isNotNull())
        .select("model_name", (1 / col(odds_col)).alias("chance"))
    )
