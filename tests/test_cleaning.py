"""The cleaner on hand-built raw rows, one rule at a time."""

from lakeworks.plans import silver
from lakeworks.schemas import RAW_TRAFFIC, RAW_WEATHER


def traffic_row(row_seq, traffic_id=1, date_time="2023-05-01 10:00:00", area="Camden", vehicles=100, speed=50.0,
                accidents=1, congestion="Low", road="Dry", visibility=1000, city="London"):
    return (row_seq, traffic_id, date_time, area, vehicles, speed, accidents, congestion, road, visibility, city)


def weather_row(row_seq, weather_id=1, temp=10.0, date_time="2023-05-01 10:00:00", humidity=50, rain=1.0, season="Spring",
                wind=5.0, visibility="1000", condition="Clear", pressure=1000.0, city="London"):
    return (row_seq, weather_id, temp, date_time, humidity, rain, season, wind, visibility, condition, pressure, city)


def clean_t(spark, rows):
    return silver.clean_traffic(spark.createDataFrame(rows, RAW_TRAFFIC)).orderBy("row_seq").collect()


def clean_w(spark, rows):
    return silver.clean_weather(spark.createDataFrame(rows, RAW_WEATHER)).orderBy("row_seq").collect()


def test_duplicate_payload_keeps_first_arrival(spark):
    out = clean_t(spark, [traffic_row(1, traffic_id=7), traffic_row(2, traffic_id=3)])
    assert [r.traffic_id for r in out] == [7]


def test_same_id_different_payload_both_survive(spark):
    out = clean_t(spark, [traffic_row(1, traffic_id=7, vehicles=1), traffic_row(2, traffic_id=7, vehicles=2)])
    assert len(out) == 2


def test_padded_city_is_a_different_payload(spark):
    out = clean_t(spark, [traffic_row(1, city="London"), traffic_row(2, city=" London")])
    assert [r.city for r in out] == ["London", "London"]


def test_null_first_id_removes_whole_group(spark):
    assert clean_t(spark, [traffic_row(1, traffic_id=None), traffic_row(2, traffic_id=3)]) == []


def test_exact_repeats_count_once(spark):
    out = clean_t(spark, [traffic_row(1), traffic_row(1)])
    assert len(out) == 1


def test_minus_one_id_dropped(spark):
    out = clean_t(spark, [traffic_row(1, traffic_id=-1, vehicles=1), traffic_row(2, traffic_id=5, vehicles=2)])
    assert [r.traffic_id for r in out] == [5]


def test_cities(spark):
    rows = [traffic_row(i, vehicles=i, city=c) for i, c in enumerate([None, "  London ", "london", "unknown"])]
    out = clean_t(spark, rows)
    assert [(r.row_seq, r.city) for r in out] == [(0, "London"), (1, "London")]


def test_day_first_time_is_read(spark):
    out = clean_t(spark, [traffic_row(1, date_time="05/04/2023 06:07")])
    assert out[0].date_time.isoformat(sep=" ") == "2023-04-05 06:07:00"


def test_clip_and_median_fill(spark):
    rows = [weather_row(i, temp=t, humidity=20 + i) for i, t in enumerate([-30.0, 10.0, 60.0, None])]
    out = clean_w(spark, rows)
    assert [r.temperature_c for r in out] == [5.0, 10.0, 35.0, 10.0]


def test_integer_median_truncated(spark):
    rows = [weather_row(i, humidity=h, temp=float(i)) for i, h in enumerate([20, 21, None])]
    assert [r.humidity for r in clean_w(spark, rows)] == [20, 21, 20]


def test_visibility_text(spark):
    rows = [weather_row(i, visibility=v, temp=float(i)) for i, v in enumerate(["100", "300", "low", "nan"])]
    assert [r.visibility_m for r in clean_w(spark, rows)] == [100, 300, 200, 200]


def test_area_mode_counts_nan_and_breaks_ties_by_value(spark):
    rows = [traffic_row(i, vehicles=i, area=a) for i, a in enumerate(["Chelsea", "camden", "Westminster", None])]
    assert [r.area for r in clean_t(spark, rows)] == ["Chelsea", "Camden", "Camden", "Camden"]


def test_invalid_mode_stays(spark):
    rows = [traffic_row(i, vehicles=i, area=a) for i, a in enumerate(["Westminster", "Westminster", "Camden"])]
    assert [r.area for r in clean_t(spark, rows)] == ["Westminster", "Westminster", "Camden"]


def test_weather_condition_repair(spark):
    rows = [weather_row(i, temp=float(i), condition=c) for i, c in enumerate(["  rain", "Hail", "nan", None])]
    assert [r.weather_condition for r in clean_w(spark, rows)] == ["Rain", "Clear", "Clear", "Clear"]


def test_season_recomputed(spark):
    rows = [weather_row(1, date_time="2023-12-01 10:00:00", season="Summer")]
    assert clean_w(spark, rows)[0].season == "Winter"


def test_missing_pressure_column_added(spark):
    df = spark.createDataFrame([weather_row(1)], RAW_WEATHER).drop("air_pressure_hpa")
    out = silver.clean_weather(df).collect()
    assert out[0].air_pressure_hpa == 1000.0


def test_empty_input_gives_empty_result_with_schema(spark):
    out = silver.clean_traffic(spark.createDataFrame([], RAW_TRAFFIC))
    assert out.count() == 0
    assert out.columns == [f.name for f in RAW_TRAFFIC.fields]


def test_timestamp_format_census_shares(spark):
    from lakeworks.plans import audits

    rows = [traffic_row(1), traffic_row(2, date_time="01/05/2023 10:00"), traffic_row(3, date_time="TBD"),
            traffic_row(4, date_time="2023-05-01T10:00")]
    out = {r.format: (r.rows, r.share) for r in audits.timestamp_format_census(spark.createDataFrame(rows, RAW_TRAFFIC), "t").collect()}
    assert out == {"yyyy-MM-dd HH:mm:ss": (1, 0.25), "dd/MM/yyyy HH:mm": (1, 0.25), "none": (1, 0.25),
                   "yyyy-MM-dd'T'HH:mm": (1, 0.25)}


def test_a_cleaned_feed_is_read_without_its_raw_table(spark, tmp_path):
    raw = str(tmp_path / "raw")
    spark.createDataFrame([weather_row(1), weather_row(2, weather_id=2, temp=None)], RAW_WEATHER).write.parquet(raw)
    cleaned = silver.clean_weather(spark.read.parquet(raw))
    assert cleaned.count() == 2
    assert cleaned.inputFiles() and not [f for f in cleaned.inputFiles() if raw in f]
