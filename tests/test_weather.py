"""Test the weather loads and reports against brute-force reference implementations."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from nestmill.functions.parsing import canonical
from nestmill.plans import forecasts, weather, weather_reports, weather_upkeep
from nestmill.streaming import weather as streams
from tests import json_model as model
from tests.inputs import (
    MAIN_MEASURES,
    MEASURES,
    assert_rows,
    assert_sequential_ids,
    group_by,
    newest,
    latest_per_key,
    collect_rows,
    sound,
    min_max_mean,
    write_tables,
)
from tests.spies import physical_plan, written_frames


def get_observations_with_site(inputs):
    return [o for o in sound(inputs.observations) if o.site]


def get_first_observation_by_site(inputs):
    """Map each site to the ID and record of its first observation."""
    first_by_site = {}
    for observation_id, observation in enumerate(sound(inputs.observations), start=1):
        if observation.site:
            first_by_site.setdefault(observation.site, (observation_id, observation))
    return first_by_site


def group_forecast_conditions(inputs):
    conditions = [
        c
        for o in sound(inputs.observations)
        for c in o.conditions
        if None not in c("id icon")
    ]
    return group_by(conditions, lambda c: c("id icon"))


def icon_url(condition):
    return f"http://weather.example/img/w/{condition.icon}.png"


def wording(conditions_by_key, key):
    return (
        (
            *conditions_by_key[key][0]("main description"),
            icon_url(conditions_by_key[key][0]),
        )
        if key in conditions_by_key
        else (None,) * 3
    )


def expected_deduplicated_pairs(inputs):
    """Yield (observation ID, observation, forecast key, row count) for the view that joins on city."""
    keys_by_id = group_by(group_forecast_conditions(inputs), lambda key: key[0])
    null_key = (None, None)
    key_counts_by_site = {
        site: Counter(
            key
            for o in group
            for c in o.conditions
            for key in keys_by_id.get(c.id, [null_key])
        )
        for site, group in group_by(
            get_observations_with_site(inputs), lambda o: o.site
        ).items()
    }
    for observation_id, observation in enumerate(sound(inputs.observations), start=1):
        for key, row_count in (
            key_counts_by_site.get(observation.site) or {null_key: 1}
        ).items():
            yield observation_id, observation, key, row_count


def test_analysis_views_and_city_lookup(spark, inputs, warehouse):
    conditions_by_key = group_forecast_conditions(inputs)
    first_by_site = get_first_observation_by_site(inputs)
    expected_analysis, expected_lookup = [], []
    for observation_id, o, key, row_count in expected_deduplicated_pairs(inputs):
        city = (None,) * 15
        if o.site:
            city_id, first_observation = first_by_site[o.site]
            city = (
                city_id,
                o.city_name,
                *o(MEASURES),
                first_observation.api_id,
                o.lat,
                o.lon,
            )
        expected_analysis.append(
            (
                observation_id,
                key[0],
                *o("captured_at captured_by ts"),
                *city,
                *wording(conditions_by_key, key),
                row_count,
            )
        )
        if o.site and o.city_name in ("Varnholt", "New Eldmoor"):
            expected_lookup.append(
                (
                    *o("response_id pos"),
                    *key,
                    *o.site,
                    *o("ts temperature humidity"),
                    row_count,
                )
            )

    assert_rows(
        weather.weather_api_to_analysis(spark, inputs.folder, warehouse),
        expected_analysis,
    )
    assert_rows(
        weather.weather_city_lookup(spark, inputs.folder, warehouse), expected_lookup
    )
    with_duplicates_df = warehouse.catalog.read("weather_analysis")
    assert (with_duplicates_df.count(), len(with_duplicates_df.columns)) == (
        sum(row[-1] for row in expected_analysis),
        21,
    )


def test_corrected_view(spark, inputs):
    conditions_by_key = group_forecast_conditions(inputs)
    expected = [
        (
            *o("response_id pos"),
            condition_pos,
            *o(f"captured_at captured_by ts city_name {MEASURES} api_id lat lon"),
            *wording(conditions_by_key, condition and condition("id icon")),
        )
        for o in sound(inputs.observations)
        for condition_pos, condition in list(enumerate(o.conditions)) or [(None, None)]
    ]
    view_df = weather.weather_analysis_corrected(spark, inputs.folder)
    assert_rows(view_df.drop("city_id"), expected)
    cities = collect_rows(
        view_df.select("city_name", "latitude", "longitude", "city_id")
    )
    assert all((None in row[:3]) == (row[3] is None) for row in cities)
    assert_sequential_ids((row[:3], row[3]) for row in cities if row[3] is not None)


def test_observations_link(spark, inputs):
    city_id_by_site = {
        site: observation_id
        for site, (observation_id, _) in get_first_observation_by_site(inputs).items()
    }
    expected = [
        (
            observation_id,
            *o("response_id pos"),
            city_id_by_site.get(o.site),
            *o("city_name api_id lat lon country ts"),
        )
        for observation_id, o in enumerate(sound(inputs.observations), start=1)
    ]
    assert_rows(
        weather_upkeep.weather_observations_link(spark, inputs.folder), expected
    )


def test_measures_backfill_is_idempotent(spark, inputs, warehouse):
    expected = [
        o(f"response_id pos {MEASURES}") for o in get_observations_with_site(inputs)
    ]
    assert_rows(
        weather_upkeep.weather_measures_backfill(spark, inputs.folder, warehouse),
        expected,
    )
    weather_upkeep.backfill_measures(warehouse)
    assert_rows(warehouse.read("measures"), expected)


def test_forecast_dimension(spark, inputs, warehouse):
    expected = [
        (
            *key,
            icon_url(group[0]),
            *group[0]("main description"),
            len({c.json for c in group}),
        )
        for key, group in group_forecast_conditions(inputs).items()
    ]
    assert_rows(
        forecasts.weather_forecasts_dimension(spark, inputs.folder, warehouse), expected
    )
    conflicts_df = warehouse.read("forecast_problems").filter("problem = 'duplicate'")
    assert conflicts_df.count() == sum(row[-1] for row in expected if row[-1] > 1)


def test_city_forecast_pairs(spark, inputs):
    first_by_site = get_first_observation_by_site(inputs)
    forecasts_by_id = group_by(
        (group[0] for group in group_forecast_conditions(inputs).values()),
        lambda c: c.id,
    )
    links = [(o, c) for o in sound(inputs.observations) for c in o.conditions]
    expected = [
        (
            link_id,
            forecast.icon,
            first_by_site[o.site][0],
            o.city_name,
            forecast.id,
            forecast.main,
        )
        for link_id, (o, condition) in enumerate(links, start=1)
        for forecast in forecasts_by_id.get(condition.id, [])
        if o.site
    ]
    assert_rows(weather.city_forecast_pairs(spark, inputs.folder), expected)


def build_observations(spark, weather_jsons):
    """Build one observation per JSON weather array. Each pair of rows shares the same (response_id, pos)."""
    rows = [
        (index // 2, 0, weather_json)
        for index, weather_json in enumerate(weather_jsons)
    ]
    raw_df = spark.createDataFrame(rows, "response_id bigint, pos int, weather string")
    return raw_df.withColumn("weather", F.parse_json("weather"))


RAIN_CONDITION = {"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}


def test_condition_variants_distinguish_well_formed_and_malformed_conditions(spark):
    # These conditions are synthetic, and most are deliberately malformed.
    overrides = [
        {},
        {},
        {"more": None},
        {"description": 'a "b"\\\n\x01/\u00e9\U0001f327'},
    ]
    overrides += [{"id": value} for value in ("500", 500.0, None, -1, 2**31)]
    overrides += [{"icon": value} for value in ("", "10", 10, None, ["10d"])]
    conditions = [RAIN_CONDITION | override for override in overrides] + [
        dict(reversed(RAIN_CONDITION.items())),
        {"id": 500},
        {},
        None,
        5,
    ]
    conditions.append(
        {"id": 500, "main": "Rain", "description": "light rain", "ICON": "10d"}
    )
    weather_jsons = [json.dumps(conditions)] * 3 + ["[]", "null", None]
    positions_by_json = group_by(
        range(len(conditions)), lambda pos: json.dumps(conditions[pos], sort_keys=True)
    )
    expected = []
    for condition_json, positions in positions_by_json.items():
        value, raw_condition = model.load(condition_json), conditions[positions[0]]
        raw_id_repr = (
            repr(raw_condition.get("id")) if isinstance(raw_condition, dict) else None
        )
        forecast_id = {"500": 500, "'500'": 500, "-1": -1}.get(raw_id_repr)
        text_fields = (
            model.text(model.get(value, key)) for key in ("icon", "main", "description")
        )
        expected.append(
            (
                model.canonical(value),
                forecast_id,
                3 * len(positions),
                *text_fields,
                0,
                0,
                positions[0],
            )
        )
    variants_df = forecasts.aggregate_condition_variants(
        build_observations(spark, weather_jsons)
    )
    assert_rows(
        variants_df.select("*", "first_landed.*").drop("first_landed"), expected
    )
    assert forecasts.aggregate_condition_variants(
        build_observations(spark, [])
    ).isEmpty()


def test_well_formed_condition_is_not_serialized_per_occurrence(spark, monkeypatch):
    def fail_on_per_occurrence_call(value):
        return (
            F.raise_error(F.to_json(value))
            if str(value) == str(F.col("condition"))
            else canonical(value)
        )

    monkeypatch.setattr(forecasts, "canonical", fail_on_per_occurrence_call)
    (variant,) = forecasts.aggregate_condition_variants(
        build_observations(spark, [json.dumps([RAIN_CONDITION])] * 5)
    ).collect()
    assert (json.loads(variant.condition_json), variant.occurrences) == (
        RAIN_CONDITION,
        5,
    )


def test_city_forecast_pairs_does_not_reparse_conditions_before_grouping(spark, inputs):
    with written_frames() as written_dfs:
        weather.city_forecast_pairs(spark, inputs.folder)
    pre_shuffle_plan = (
        physical_plan(written_dfs[1]).toString().rpartition("Exchange")[2]
    )
    assert "condition_pos" in pre_shuffle_plan
    assert "Filter" not in pre_shuffle_plan.partition("Generate")[0]


def test_measures_by_latitude_are_sorted_by_rank(spark, inputs):
    sort_keys = sorted(
        (round(o.lat), o.city_name) for o in get_observations_with_site(inputs)
    )
    expected = [
        (
            *o("response_id pos"),
            bisect_left(sort_keys, (round(o.lat), o.city_name)) + 1,
            *o.site,
            *o(MAIN_MEASURES),
        )
        for o in get_observations_with_site(inputs)
    ]
    actual = collect_rows(
        weather_reports.city_measures_by_latitude(spark, inputs.folder)
    )
    assert_rows(actual, expected)
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)


def readings(inputs):
    return latest_per_key(sound(inputs.observations), "api_id ts")


def test_daily_weather(spark, inputs):
    expected = []
    for key, group in group_by(
        readings(inputs), lambda o: (o.api_id, o.ts.date())
    ).items():
        condition_counts = Counter(
            c.main for o in group for c in o.conditions if c.main is not None
        )
        top_condition = min(
            condition_counts.items(),
            key=lambda item: (-item[1], item[0]),
            default=[None],
        )[0]
        expected.append(
            (
                *key,
                len(group),
                *min_max_mean(o.temperature for o in group),
                top_condition,
            )
        )
    assert_rows(weather_reports.city_daily_weather(spark, inputs.folder), expected)


def test_measure_quantiles(spark, inputs):
    values = [
        (o.country, measure, float(o[measure]))
        for o in sound(inputs.observations)
        for measure in ("temperature", "pressure", "humidity", "wind_speed")
        if o[measure] is not None
    ]
    groups = {
        key: sorted(row[2] for row in rows)
        for key, rows in group_by(values, lambda r: r[:2]).items()
    }
    actual = collect_rows(
        weather_reports.approx_measure_quantiles(spark, inputs.folder)
    )
    assert_rows(
        [row[:5] for row in actual],
        [(*key, len(g), g[0], g[-1]) for key, g in groups.items()],
    )
    for row in actual:
        group = groups[row[:2]]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[5:]):
            ranks = range(
                bisect_left(group, estimate) + 1, bisect_right(group, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(group)) for rank in ranks)
                <= len(group) / 100 + 1
            )


def test_identity_clusters(spark, inputs):
    observations_by_api_id = group_by(
        [o for o in sound(inputs.observations) if o.api_id is not None],
        lambda o: o.api_id,
    )
    clusters = []
    for api_id, group in observations_by_api_id.items():
        ids, sites = {api_id}, {o.site for o in group} - {None}
        for overlapping in [cluster for cluster in clusters if cluster[1] & sites]:
            clusters.remove(overlapping)
            ids, sites = ids | overlapping[0], sites | overlapping[1]
        clusters.append((ids, sites))
    expected = [
        (api_id, min(ids), len(ids), len(sites))
        for ids, sites in clusters
        for api_id in ids
    ]
    assert_rows(weather_reports.city_identity_clusters(spark, inputs.folder), expected)


def test_incremental_city_merge_preserves_surrogate_keys(spark, inputs, warehouse):
    batch_boundaries = [
        datetime(2024, 2, 19, tzinfo=UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    expected = []
    for site, group in group_by(
        get_observations_with_site(inputs), lambda o: o.site
    ).items():
        first_batch = (
            min(bisect_right(batch_boundaries, o.captured_at) for o in group) + 1
        )
        latest = newest(group)
        expected.append(
            (
                *site,
                latest.api_id,
                latest.country,
                first_batch,
                latest.captured_at,
                len(group),
            )
        )
    actual = sorted(
        collect_rows(
            weather_upkeep.cities_incremental_merge(spark, inputs.folder, warehouse)
        )
    )
    assert_rows([row[1:] for row in actual], expected)
    assert_sequential_ids((row[1:4], row[0]) for row in actual)
    assert [row[6] for row in actual] == sorted(row[6] for row in actual)
    assert_rows(
        weather_upkeep.cities_incremental_merge(spark, inputs.folder, warehouse), actual
    )


def distinct_readings(inputs):
    return {
        o(f"api_id ts {MEASURES}")
        for o in sound(inputs.observations)
        if None not in o("api_id ts")
    }


def hourly_figures(inputs):
    timestamped = [o for o in sound(inputs.observations) if o.ts]
    for key, group in group_by(
        timestamped, lambda o: (o.country, o.ts.replace(minute=0, second=0))
    ).items():
        stale_count = sum(o.captured_at - o.ts > timedelta(hours=1) for o in group)
        yield *key, len(group), stale_count, *min_max_mean(o.temperature for o in group)


def latest_readings(inputs):
    for group in group_by(readings(inputs), lambda o: o.api_id).values():
        *earlier, latest = sorted(group, key=lambda o: o.ts)
        previous = earlier[-1]("ts temperature") if earlier else (None, None)
        yield *latest(
            "api_id ts city_name temperature pressure humidity captured_at"
        ), *previous


def test_streaming_readings(spark, inputs):
    assert_rows(
        streams.stream_weather_readings(spark, inputs.folder), distinct_readings(inputs)
    )


def test_streaming_hourly_aggregates(spark, inputs):
    assert_rows(
        streams.stream_weather_hourly(spark, inputs.folder), hourly_figures(inputs)
    )


def test_streaming_latest_reading_per_city(spark, inputs):
    assert_rows(
        streams.stream_city_latest(spark, inputs.folder), latest_readings(inputs)
    )


def has_broadcast_join_on(join_key, *dfs):
    return any(
        f"BroadcastHashJoin [{join_key}#" in physical_plan(df).toString() for df in dfs
    )


def write_single_observation(folder):
    body = '{"list":[{"name":"Varnholt","coord":{"lat":1,"lon":2},"wind":{"deg":3}}]}'
    return write_tables(
        folder, weather_responses=[{"response_id": 1, "response": body}]
    )


def test_load_does_not_broadcast_observations(spark, warehouse, tmp_path):
    with written_frames() as written_dfs:
        weather.weather_api_to_analysis(
            spark, write_single_observation(tmp_path), warehouse
        )
    assert not has_broadcast_join_on("response_id", *written_dfs)
    assert warehouse.read("observations").count() == 1


def test_analysis_view_does_not_broadcast_measures(spark, tmp_path):
    view_df = weather.weather_api_to_analysis(spark, write_single_observation(tmp_path))
    assert not has_broadcast_join_on("observation_id", view_df)
    assert_rows(view_df.select("wind_deg"), [(3.0,)])


def test_city_lookup_does_not_broadcast_full_observation_tables(spark, tmp_path):
    with written_frames() as written_dfs:
        lookup_df = weather.weather_city_lookup(
            spark, write_single_observation(tmp_path)
        )
    assert not has_broadcast_join_on(
        "response_id", *written_dfs
    ) and not has_broadcast_join_on("observation_id", lookup_df)
    assert_rows(lookup_df.select("city_name"), [("Varnholt",)])


def test_backfill_does_not_broadcast_new_values(spark, tmp_path):
    with written_frames() as written_dfs:
        measures_df = weather_upkeep.weather_measures_backfill(
            spark, write_single_observation(tmp_path)
        )
    assert not has_broadcast_join_on("response_id", *written_dfs)
    assert_rows(measures_df.select("wind_deg"), [(3.0,)])
