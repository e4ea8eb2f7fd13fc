"""Explicit schemas for the input tables and measurements. Schemas are never inferred."""

import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Measurement:
    """A measurement definition: tags identify a series within a site, and fields hold the values."""

    name: str
    tags: tuple[str, ...]
    gauges: tuple[str, ...]
    counters: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a series."""
        return ("site_id", *self.tags)

    @property
    def fields(self) -> tuple[str, ...]:
        """The value columns: gauges (power in watts), then counters (cumulative energy in kWh)."""
        return (*self.gauges, *self.counters)

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of ``schema``."""
        return ("seq", *self.keys, "ts", *self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema of the write log, in which a higher ``seq`` is newer."""
        tags = [f"{tag} string" for tag in self.tags]
        fields = [f"{field} double" for field in self.fields]
        return ", ".join(
            ["seq bigint", "site_id bigint", *tags, "ts timestamp", *fields]
        )

    def to_json(self) -> str:
        """Serialise the definition to the JSON format persisted by the store."""
        return json.dumps(astuple(self))

    @classmethod
    def from_json(cls, text: str) -> "Measurement":
        """Deserialise a definition produced by ``to_json``."""
        name, *column_groups = json.loads(text)
        return cls(name, *map(tuple, column_groups))


METER = Measurement(
    "meter", tags=(), gauges=("watt",), counters=("kwh_total_in", "kwh_total_out")
)
PLUG = Measurement(
    "plug", tags=("room",), gauges=("watt_now", "watt_last"), counters=("kwh_total",)
)
# Only one plug per site measures solar production, so the room tag is not needed in the key.
SOLAR = Measurement("solar", tags=(), gauges=PLUG.gauges, counters=PLUG.counters)

# Key columns of a point with arbitrary tags, and of a single field of that point.
POINT_KEYS = ("site_id", "measurement", "tag_text", "ts")
FIELD_KEYS = (*POINT_KEYS, "field_name")

# Senders' sequence numbers start near 0. Estimates rank below all of them, and uploads above.
ESTIMATE_SEQ, UPLOAD_SEQ = -(2**62), 2**62

TABLE_SCHEMAS = {
    "meter_readings": METER.schema,
    "plug_readings": PLUG.schema,
    "messages": "seq bigint, topic string, payload string, received_at timestamp",
    "devices": "device string, site_id bigint, room string",
    "sites": "site_id bigint, area string, pv_peak_w double",
    "point_writes": (
        "seq bigint, site_id bigint, measurement string, "
        "tag_set array<struct<tag_name: string, tag_value: string>>, "
        "field_set array<struct<field_name: string, field_value: double>>, "
        "ts timestamp, received_at timestamp"
    ),
    "register_readings": "seq bigint, site_id bigint, ts timestamp, code string, raw_value double",
    "register_map": "code string, divisor double, unit string, field_name string, decimals int",
    "extract_files": "file_id bigint, site_id bigint, written_at timestamp, file_text string",
    "subscriptions": "subscription_id bigint, subscriber string, topic_filter string",
}
