"""Edge-case tests for the broker log analyses, using synthetic payloads."""

from datetime import timedelta
from itertools import product

from pyspark.sql import functions as F

from tests.helpers import utc_ts, make_df, collect_sorted
from wattweave.plans import traffic

NOW = utc_ts("12:00")


def reference_topic_matches(topic_filter, topic):
    if topic.startswith("$") and topic_filter[0] in "+#":
        return False
    filter_levels, topic_levels = topic_filter.split("/"), topic.split("/")
    if filter_levels[-1] == "#":
        filter_levels, topic_levels = (
            filter_levels[:-1],
            topic_levels[: len(filter_levels) - 1],
        )
    return len(filter_levels) == len(topic_levels) and all(
        pattern in ("+", level)
        for pattern, level in zip(filter_levels, topic_levels, strict=True)
    )


def generate_topic_paths(levels):
    return [
        "/".join(path) for depth in (1, 2, 3) for path in product(levels, repeat=depth)
    ]


def test_subscription_matching_agrees_with_reference_implementation():
    topics, filters = generate_topic_paths(["a", "", "+", "$x"]), generate_topic_paths(
        ["a", "", "+", "#", "$x", "a+"]
    )
    messages_df = make_df(
        "messages", [(seq, topic, None, NOW) for seq, topic in enumerate(topics)] * 2
    )
    subscriptions_df = make_df(
        "subscriptions",
        [
            (sub_id, "someone", topic_filter)
            for sub_id, topic_filter in enumerate(filters)
        ],
    )
    expected = []
    for sub_id, topic_filter in enumerate(filters):
        is_valid = (
            topic_filter != ""
            and "a+" not in topic_filter
            and "#" not in topic_filter[:-1]
        )
        expected.append(
            (
                sub_id,
                is_valid,
                sum(
                    is_valid and reference_topic_matches(topic_filter, topic)
                    for topic in topics
                ),
            )
        )
    matched_df = traffic.match_subscriptions(messages_df, subscriptions_df)
    assert (
        collect_sorted(matched_df, "subscription_id", "is_valid", "n_messages")
        == expected
    )


def test_key_inventory_recurses_into_objects_but_not_arrays():
    payloads = [
        '{"a":{"b":1,"c":{"d":{"e":null}}},"a.b":2.5,"list":[{"x":1}]}',
        '{"a":{"b":1},"a":{"b":"1"},"":true}',
        "{}",
    ]
    messages_df = make_df(
        "messages",
        [
            (seq, f"tele/{seq}/SENSOR", payload, NOW)
            for seq, payload in enumerate(payloads)
        ],
    )
    assert collect_sorted(
        traffic.build_payload_key_inventory(messages_df),
        "key_path",
        "json_type",
        "n_messages",
    ) == [
        ("", "boolean", 1),
        ("a", "object", 2),
        ("a.b", "number", 1),
        ("a.b", "string", 1),
        ("a.c", "object", 1),
        ("a.c.d", "object", 1),
        ("a.c.d.e", "null", 1),
        ("list", "array", 1),
    ]


def test_spark_job_count_is_independent_of_payload_depth(spark):
    def count_jobs(depth):
        messages_df = make_df(
            "messages", [(1, "tele/m/SENSOR", '{"a":' * depth + "1" + "}" * depth, NOW)]
        )
        spark.sparkContext.setJobGroup(job_group := f"depth {depth}", "")
        assert (
            len(collect_sorted(traffic.build_payload_key_inventory(messages_df)))
            == depth
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(2) == count_jobs(250)


def test_cadence_command_applies_until_next_valid_command():
    command_topic = "cmnd/m/TelePeriod"
    reading_topic = "tele/m/SENSOR"
    events = [
        (0, reading_topic, ""),
        (0, command_topic, "0010"),
        (0, reading_topic, ""),
        (12, reading_topic, ""),
        (13, command_topic, "0"),
    ]
    events += [(14, command_topic, " 5"), (24.001, reading_topic, "")]
    events += [
        (9000, command_topic, "60"),
        (9000, command_topic, "30"),
        (9030, reading_topic, ""),
    ]
    rows = [
        (seq, topic, payload, NOW + timedelta(seconds=offset_s))
        for seq, (offset_s, topic, payload) in enumerate(events)
    ]
    messages_df = make_df("messages", rows)
    result_df = traffic.cadence_compliance(messages_df).withColumn(
        "mean_interval_s", F.round("mean_interval_s", 6)
    )
    assert collect_sorted(result_df) == [
        (1, "m", 10, 3, 1, 12.0005),
        (7, "m", 60, 0, 0, None),
        (8, "m", 30, 1, 0, None),
    ]
