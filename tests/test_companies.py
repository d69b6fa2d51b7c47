"""Company-level views against reference SQL, and founder groups against a plain search."""

from __future__ import annotations

import pytest

import oracle
from venturelens.operators import companies, enrich
from venturelens.sources.tables import read_table

CASES = {
    "company_feature_build": (companies.company_feature_build, companies.COMPANY_FEATURE_BUILD_SQL),
    "collection_quality_report": (companies.collection_quality_report, companies.COLLECTION_QUALITY_REPORT_SQL),
    "investor_track_record": (companies.investor_track_record, companies.INVESTOR_TRACK_RECORD_SQL),
    "company_year_panel": (companies.company_year_panel, companies.COMPANY_YEAR_PANEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    if folder is None:
        pytest.skip("no odd-rows copy of the tables")
    job, sql = CASES[name]
    oracle.assert_matches(job(spark, folder), oracle.duck(folder), sql)


def groups_by_search(listed: set, links: set) -> dict:
    """{company: (least company of its group, companies, people)} by walking the links."""
    people, founded = {}, {}
    for company, person in links:
        people.setdefault(company, set()).add(person)
        founded.setdefault(person, set()).add(company)
    out = {}
    for start in sorted(listed):
        if start in out:
            continue
        group, met, todo = {start}, set(), [start]
        while todo:
            for person in people.get(todo.pop(), set()) - met:
                met.add(person)
                todo += founded[person] - group
                group |= founded[person]
        out |= {company: (start, len(group), len(met)) for company in group}
    return out


def test_founder_groups(spark, sf0001):
    landed = read_table(spark, sf0001, "founder_lists")
    # A made-up chain of companies, each sharing one founder with the next, and one without founders.
    made = [(f"chain{i:02}", [(f"x{i}", None, None), (f"x{i + 1}", None, None)]) for i in range(20)] + [("alone", None)]
    rows = spark.createDataFrame([(c, 0, 10_000_000 + i, f) for i, (c, f) in enumerate(made)],
                                 "company_id string, shard_seq int, pos int, founders array<struct<id:string,name:string,title:string>>")
    lists = landed.select(rows.columns).unionByName(rows)
    links = {(r[0], r[1]) for r in enrich.founder_links_of(lists).select("company_id", "person_id").collect()}
    expected = groups_by_search({r[0] for r in lists.select("company_id").collect()}, links)
    found = companies.founder_groups(lists).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert expected["chain19"] == ("chain00", 20, 21) and expected["alone"] == ("alone", 1, 0)
