"""Next regions: what is listed, and twice the hits of always naming the most frequent ones."""

from collections import Counter, defaultdict

from trendstar import tables
from trendstar.plans import next_regions


def test_listed_regions_beat_the_most_frequent_ones(spark, sf01):
    listed = defaultdict(list)
    for r in next_regions.recommend_next_regions(spark, sf01).orderBy("video_id", "position").collect():
        assert r.position == len(listed[r.video_id]) + 1
        listed[r.video_id].append(r.region_code)
    rows = tables.chart_rows(spark, sf01)
    entries = next_regions.region_entries(rows)
    new = entries.where(entries.first_run >= next_regions.LEARN_BEFORE)
    shown = defaultdict(set)
    for r in new.where("region_run = first_run").collect():
        shown[r.video_id].add(r.region_code)
    assert shown.keys() == listed.keys()
    assert all(len(set(codes)) == 10 and not set(codes) & shown[v] for v, codes in listed.items())
    past = next_regions.region_entries(rows.where(rows.run_label < next_regions.LEARN_BEFORE))
    often = Counter(r.region_code for r in next_regions.followers(past).collect())
    frequent = [code for code, _ in often.most_common(10)]
    came = next_regions.followers(new).collect()
    hits = sum(r.region_code in listed[r.video_id] for r in came)
    plain = sum(r.region_code in frequent for r in came)
    assert len(came) > 100 and hits >= 2 * plain, (len(came), hits, plain)


def test_without_a_past_every_other_region_is_listed(spark):
    rows = spark.createDataFrame(
        [("2024-11-02_05-00-00", "v", "A"), ("2024-11-02_05-00-00", "v", "A"), ("2024-11-03_05-00-00", "v", "B"),
         ("2024-11-03_05-00-00", "", "B"), ("2024-11-03_05-00-00", None, "B")],
        "run_label string, video_id string, region_code string",
    )
    regions = spark.createDataFrame([("C",), ("B",), ("A",)], "code string")
    entries = next_regions.region_entries(rows)
    model = next_regions.learn_chances(entries.where("false"), regions)
    got = sorted(tuple(r) for r in next_regions.recommend(entries, model).collect())
    assert got == [("v", 1, "B", "2024-11-02_05-00-00"), ("v", 2, "C", "2024-11-02_05-00-00")]
