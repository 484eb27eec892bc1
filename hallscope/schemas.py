"""Input table schemas and store table constraints."""

from dataclasses import dataclass

COUNTER_COLUMNS = ("game", "bb", "rb", "medals")
SEAT_KEY = ("hall_id", "unit_no")
UNIT_DAY_KEY = ("hall_id", "unit_no", "play_date")

SCHEMAS = {
    "prefectures": "prefecture_id BIGINT, prefecture_name STRING",
    "halls": "hall_id BIGINT, hall_name STRING, prefecture_id BIGINT",
    "models": "model_id BIGINT, model_name STRING",
    "results": (
        "result_id BIGINT, hall_id BIGINT, model_id BIGINT, unit_no BIGINT, play_date DATE, "
        "game BIGINT, bb BIGINT, rb BIGINT, medals BIGINT"
    ),
    "drop_files": "file_id BIGINT, file_name STRING, arrived_at TIMESTAMP, body STRING",
    "saved_pages": (
        "page_id BIGINT, prefecture_name STRING, url STRING, fetched_at TIMESTAMP, html STRING"
    ),
    "unit_lists": (
        "capture_id BIGINT, hall_id BIGINT, play_date DATE, captured_at TIMESTAMP, "
        "model_name STRING, row_texts ARRAY<STRING>"
    ),
    "setting_labels": "hall_id BIGINT, unit_no BIGINT, play_date DATE, setting_no BIGINT",
    "hall_worklist": (
        "entry_id BIGINT, prefecture_name STRING, hall_name STRING, days_ago BIGINT, "
        "period_days BIGINT, extra_months BIGINT"
    ),
    "area_maps": "file_name STRING, body STRING",
    "model_specs": "model_name STRING, body STRING",
    "model_aliases": "alias_name STRING, canonical_name STRING",
}


@dataclass(frozen=True)
class TableConstraints:
    """Key and not-null constraints enforced when rows are inserted into a store table."""

    id_column: str
    natural_key: tuple[str, ...]
    also_required: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [self.id_column, *self.natural_key, *self.also_required]


STORE_TABLES = {
    "prefectures": TableConstraints("prefecture_id", ("prefecture_name",)),
    "halls": TableConstraints("hall_id", ("hall_name", "prefecture_id")),
    "models": TableConstraints("model_id", ("model_name",)),
    "results": TableConstraints("result_id", UNIT_DAY_KEY, ("model_id",)),
}
