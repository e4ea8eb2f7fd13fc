"""Tests for validation and decoding. All payloads and files, including the corrupted ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import utc_ts, evaluate_expression, make_df, collect_sorted
from wattweave.functions.payloads import (
    mask_json_values,
    parse_json_number,
    extract_json_text,
)
from wattweave.ingest import extracts, messages
from wattweave.ingest.registers import pivot_registers
from wattweave.schemas import METER, PLUG, Measurement

METER_TOPIC = "tele/m/SENSOR"
PLUG_TOPIC = "p/status/switch:0"
NOW = utc_ts("12:00")


def meter(
    power="80",
    total_in="16.4396",
    total_out="14.6403",
    time='"2024-03-16T06:44:08"',
    extra="",
):
    return f'{{"Time":{time},"Meter":{{"Total_in":{total_in},"Power_cur":{power},"Total_out":{total_out}}}{extra}}}'


def plug(
    power="12.5",
    total="12345.678",
    history="[100,205,7.5]",
    clock="1718013605",
    extra="",
):
    return f'{{"apower":{power},"aenergy":{{"total":{total},"by_minute":{history},"minute_ts":{clock}}}{extra}}}'


def log(*topic_payloads):
    return make_df(
        "messages",
        [
            (seq, topic, payload, NOW)
            for seq, (topic, payload) in enumerate(topic_payloads)
        ],
    )


@pytest.fixture(scope="module")
def devices():
    return make_df("devices", [("m", 1, None), ("p", 1, "kitchen")])


def get_rejection_reasons(devices, topic, payloads):
    decoded_df = messages.decode_messages(
        log(*[(topic, payload) for payload in payloads]), devices
    )
    return {
        payloads[seq]: reason
        for seq, reason in collect_sorted(decoded_df, "seq", "reason")
    }


def test_decodes_and_deduplicates_readings(devices):
    messages_df = log((METER_TOPIC, meter()), (PLUG_TOPIC, plug()))
    decoded_df = messages.decode_and_deduplicate(
        messages_df.union(messages_df), devices
    )
    assert collect_sorted(messages.to_measurement_writes(decoded_df, METER)) == [
        (0, 1, utc_ts("2024-03-16 05:44:08"), 80, 16.4396, 14.6403)
    ]
    assert collect_sorted(messages.to_measurement_writes(decoded_df, PLUG)) == [
        (1, 1, "kitchen", utc_ts("10:00:05"), 12.5, 12.3, 12.346)
    ]


def test_decodes_binary_payloads_as_text(devices):
    messages_df = log((METER_TOPIC, meter())).withColumn(
        "payload", col("payload").cast("binary")
    )
    assert collect_sorted(
        messages.decode_messages(messages_df, devices), "watt", "reason"
    ) == [(80, None)]


def test_payload_must_be_single_valid_json_object(devices):
    payloads = [
        None,
        "",
        " ",
        "null",
        "offline",
        "7",
        f"[{meter()}]",
        meter()[:-1],
        meter() + "x",
        meter() * 2,
    ]
    payloads += [
        meter() + "]",
        meter() + ",0]",
        f"{meter()},{meter()}",
        meter().replace('"', "'"),
        meter(extra=","),
    ]
    payloads += [meter(power=text) for text in ("NaN", "080", "+1", "1.", "tru")] + [
        meter(extra=',"Log":"a\nb"')
    ]
    assert get_rejection_reasons(devices, METER_TOPIC, payloads) == dict.fromkeys(
        payloads, "not_json_object"
    )


def test_validates_meter_fields(devices):
    valid = [
        meter(power="null"),
        meter(power="-1.5e2"),
        f" \n{meter()}\t",
        meter(extra=',"Log":{"a":[1],"a":2}'),
    ]
    valid += ['{"Meter":5,' + meter()[1:], meter().replace("Time", "T\\u0069me")]
    invalid = [
        "{}",
        meter(power='"80"'),
        meter(power='"NaN"'),
        meter(power="true"),
        meter(power="[80]"),
    ]
    invalid += [
        meter("null", "null", "null"),
        meter().replace("Power", "power"),
        meter(extra=',"Meter":5'),
    ]
    invalid += [
        meter(time=text)
        for text in (
            "null",
            "1710567848",
            '"2024-02-30T06:44:08"',
            '["2024-03-16T06:44:08"]',
        )
    ]
    assert get_rejection_reasons(
        devices, METER_TOPIC, valid + invalid
    ) == dict.fromkeys(valid) | dict.fromkeys(invalid, "bad_field")


def test_validates_plug_fields(devices):
    valid = [
        plug(power='"-12.5"'),
        plug(history='["1",2.5]'),
        plug(clock='"1718013605"'),
        plug(clock="1718013605.9"),
    ]
    valid += [plug(extra=',"temperature":5'), plug(extra=',"temperature":{"tC":"hot"}')]
    invalid = [
        plug(power=text) for text in ("null", '"1e3"', '" 1"', '"1."', '""', "{}")
    ] + [plug(total='"1"')]
    invalid += [
        plug(history=text)
        for text in (
            "[1]",
            "[]",
            "[1,2,null]",
            '[1,2,"-"]',
            "[1,[2]]",
            '"[1,2]"',
            "null",
        )
    ]
    invalid += [
        plug(history='["1,2"]'),
        plug(history='{"a":1,"b":2}'),
        plug(history='["1,2",3]'),
    ]
    invalid += [plug(clock=text) for text in ('"1718013605.0"', "1e12", "null")]
    assert get_rejection_reasons(devices, PLUG_TOPIC, valid + invalid) == dict.fromkeys(
        valid
    ) | dict.fromkeys(invalid, "bad_field")


def test_duplicate_json_keys_use_last_value(devices):
    messages_df = log(
        (METER_TOPIC, meter(power='1,"Power_cur":2')),
        (METER_TOPIC, meter(power='1,"Power_cur":null')),
    )
    assert collect_sorted(
        messages.decode_messages(messages_df, devices), "seq", "watt", "reason"
    ) == [(0, 2, None), (1, None, None)]


def test_validates_route_and_device_before_payload(devices):
    messages_df = log(
        ("a/p/status/switch:0", plug()),
        ("tele/M/SENSOR", "broken"),
        ("/status/switch:0", plug()),
    )
    decoded_df = messages.decode_messages(messages_df, devices)
    assert collect_sorted(decoded_df, "seq", "reason") == [
        (0, "unrouted"),
        (1, "unknown_device"),
        (2, "unknown_device"),
    ]
    assert collect_sorted(messages.refused(decoded_df), "seq") == [(1,), (2,)]


def test_custom_route_decodes_new_device_type(devices):
    def decode_heat_pump(df, document, _timezone):
        return df.withColumns(
            {
                "heat_w": parse_json_number(extract_json_text(document, "$.heat")),
                "_ts": col("received_at"),
            }
        )

    heat_pump = Measurement("heat_pump", tags=(), gauges=("heat_w",), counters=())
    routes = [
        *messages.ROUTES,
        messages.Route(heat_pump, "pumps/{device}", decode_heat_pump),
    ]
    decoded_df = messages.decode_and_deduplicate(
        log(("pumps/m", '{"heat":900}'), (METER_TOPIC, meter())), devices, routes=routes
    )
    assert collect_sorted(messages.to_measurement_writes(decoded_df, heat_pump)) == [
        (0, 1, NOW, 900)
    ]


def test_mask_json_values_preserves_keys_types_and_syntax_errors():
    def infer_schema(value):
        if isinstance(value, dict):
            return {key: infer_schema(member) for key, member in value.items()}
        return type(value)

    def infer_json_schema(text):
        try:
            return infer_schema(json.loads(text, parse_int=float))
        except ValueError:
            return None

    def corrupt_payload(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *'"\\:,0-.e[]{} \n'])
            + text[position + rng.randrange(2) :]
        )

    rng = random.Random(4)
    valid_payloads = [
        meter(),
        plug(),
        plug(extra=r',"a\":1,":2,":3,":"x\":4,","k5": [1, "b",{"c":6}]'),
    ]
    payloads = valid_payloads + [
        corrupt_payload(rng.choice(valid_payloads)) for _ in range(5000)
    ]
    masked = evaluate_expression(
        "payload string", payloads, mask_json_values(col("payload"))
    )
    assert masked[1] == plug("0", "0", "[]", "0")
    assert list(map(infer_json_schema, masked)) == list(
        map(infer_json_schema, payloads)
    )


def test_live_power_is_truncated_toward_zero():
    powers = ["79.9", "-0.6", "2147483647.5", "2147483648", '"5"', "null"]
    messages_df = log(
        *[("tele/any/SENSOR", meter(power, time="null")) for power in powers]
    )
    assert collect_sorted(messages.extract_live_power(messages_df), "seq", "watt") == [
        (0, 79),
        (1, 0),
        (2, 2147483647),
    ]


def test_pivot_registers_scales_and_keeps_latest_valid_value():
    register_map_df = make_df(
        "register_map",
        [
            ("in", 1000, "kWh", "Total_in", 4),
            ("w", 1, "W", "Power_cur", 0),
            ("out", 1000, "kWh", "Total_out", 4),
        ],
    )
    raw_readings = [
        ("in", 1.0),
        ("in", 16439.6),
        ("in", float("nan")),
        ("w", -80.5),
        ("w", None),
        ("OUT", 14640.3),
    ]
    readings_df = make_df(
        "register_readings",
        [(seq, 1, NOW, *row) for seq, row in enumerate(raw_readings)],
    )
    assert collect_sorted(
        pivot_registers(readings_df, register_map_df), *METER.fields
    ) == [(-81, 16.4396, None)]


def test_extract_lines_are_parsed_with_per_file_header():
    time = "2024-06-10T10:00:00Z"
    lines = [
        "watt\tnote\ttime\twatt",
        f"1\tx\t{time}\t9",
        "",
        f"2\t\t{time}\t",
        f"1,5\t\t{time}\t",
        f"3\t{time}",
    ]
    lines += ["watt\tnote\ttime\twatt", "4\t\t2024-06-31T10:00:00Z\t"]
    files = [
        (2, 1, utc_ts("11:00"), "\r\n".join(lines)),
        (1, 1, utc_ts("11:30"), f"time\tkwh_total_in\twatt\n{time}\t-7.25\t\n"),
        (3, 1, NOW, None),
        (4, 1, NOW, "watt\n5"),
    ]
    validated_df = extracts.validate_lines(make_df("extract_files", files))
    assert collect_sorted(extracts.merge_valid_lines(validated_df)) == [
        (1, utc_ts("10:00"), 2, -7.25, None, 3)
    ]
    assert collect_sorted(
        validated_df.dropna(subset="reason"), "file_id", "line_no", "reason"
    ) == [
        (2, 5, "bad_number"),
        (2, 6, "cell_count"),
        (2, 7, "bad_time"),
        (2, 8, "bad_time"),
        (4, 2, "bad_time"),
    ]
