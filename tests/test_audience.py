"""Campaign reach against a plain greedy search, and the promise of the anonymised export."""

from __future__ import annotations

from reelhouse.plans import audience, jobs


def test_reach_plan_matches_a_greedy_search(spark, data_dir):
    sessions = jobs.viewing_enriched(spark, f"{data_dir}/odd").select("user_id", "content_id").distinct().collect()
    fans: dict[str, set] = {}
    for user, episode in sessions:
        fans.setdefault(episode, set()).add(user)
    everyone, reached, want = {r[0] for r in sessions}, set(), []
    for pick in range(1, 11):
        best = min(fans, key=lambda e: (-len(fans[e] - reached), e))
        if not fans[best] - reached:
            break
        want.append((pick, best, len(fans[best] - reached), len(fans[best] | reached), len(fans[best] | reached) / len(everyone)))
        reached |= fans[best]
    assert [tuple(r) for r in jobs.campaign_reach_plan(spark, f"{data_dir}/odd").collect()] == want


def test_reach_plan_ends_when_everyone_is_reached(spark):
    S = spark.createDataFrame([("u1", "b"), ("u2", "b"), ("u1", "a"), ("u3", "c"), ("u3", "a")], "user_id string, content_id string")
    assert [tuple(r)[:4] for r in audience.campaign_reach_plan(spark, S).collect()] == [(1, "a", 2, 2), (2, "b", 1, 3)]
    assert audience.campaign_reach_plan(spark, S.limit(0)).count() == 0


def test_every_group_of_the_export_stands_for_enough_viewers(spark):
    # Made-up viewers: six Belgian and three French children, three Swiss ones, and two lone adults.
    people = [("BE", 7)] * 6 + [("FR", 7)] * 3 + [("CH", 8)] * 3 + [(None, 40), ("FR", 60)]
    rows = [(f"u{i}", c, a, f"e{i}", None, "pc", 1.0, 0.5) for i, (c, a) in enumerate(people) for _ in range(2)]
    S = spark.createDataFrame(rows, "user_id string, user_country string, user_age long, content_id string, viewing_date date, "
                                    "device_type string, view_duration_minutes double, completion_rate double")
    groups: dict[tuple, set] = {}
    for r in audience.anonymised_session_export(S).collect():
        groups.setdefault((r["country"], r["age_band"]), set()).add(r["content_id"])
    assert {g: len(v) for g, v in groups.items()} == {("BE", "6-8"): 6, ("*", "6-8"): 6}
    assert audience.anonymised_session_export(S, k=1).count() == len(rows)
