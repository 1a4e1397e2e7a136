"""Test that samples are correctly stratified, unbiased and reproducible for a given seed."""

from collections import Counter, defaultdict

import pytest

from ringledger.operators.ported_numbers import sample_porting_records
from ringledger.operators.sampling import sample_per_group
from ringledger.queries.portability import mnp_ported_sample
from ringledger.sources.tables import read_table
from tests.support import to_multiset, make_df

COMPETITORS = [
    ("Vodafone", "2010", "QPI"),
    ("Orange", "2012", "QPE"),
    ("WE", "2015", "QPQ"),
]


def get_stratum_populations(details: list) -> dict[tuple[str, str], Counter]:
    operator_by_prefix = {prefix: name for name, prefix, _ in COMPETITORS}
    operator_by_code = {code: name for name, _, code in COMPETITORS}
    strata = defaultdict(Counter)
    for row in details:
        if row.prefix == "2011" and row.nprefix in operator_by_code:
            origin = "Home"
            target = operator_by_code[row.nprefix]
        elif row.prefix != "2011" and row.nprefix == "QPM":
            origin = operator_by_prefix.get(row.prefix, "Unknown")
            target = "Home"
        else:
            continue
        strata[origin, "out"][row.msisdn, row.mnp_date, target] += 1
        strata[target, "in"][row.msisdn, row.mnp_date, origin] += 1
    strata.pop(("Unknown", "out"), None)
    return strata


def test_each_stratum_is_sampled_from_its_population(spark, data_dir):
    populations = get_stratum_populations(
        read_table(spark, data_dir, "mnp_details").collect()
    )
    samples = defaultdict(list)
    for row in mnp_ported_sample(spark, data_dir).collect():
        samples[row.operator_name, row.direction].append(row)

    assert samples.keys() == populations.keys()
    for stratum, rows in samples.items():
        population_size = populations[stratum].total()
        assert sorted(row.sample_no for row in rows) == list(
            range(1, min(20, population_size) + 1)
        )
        assert {row.population for row in rows} == {population_size}
        assert Counter(row[4:] for row in rows) <= populations[stratum]


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    details_df = read_table(spark, odd_dir, "mnp_details")
    sample = to_multiset(sample_porting_records(details_df, size=3, seed=7))
    assert (
        to_multiset(sample_porting_records(details_df.repartition(5), size=3, seed=7))
        == sample
    )
    assert to_multiset(sample_porting_records(details_df, size=3, seed=8)) != sample


@pytest.mark.parametrize("buckets", [1, 2, 4096])
def test_duplicate_and_unique_rows_are_sampled_uniformly(spark, buckets):
    num_groups, values = 3000, "aaaaaabbcd"
    df = make_df(
        spark,
        "g bigint, value string",
        [(g, v) for g in range(num_groups) for v in values],
    )

    sample_df = sample_per_group(df, ["g"], size=3, seed=1, buckets=buckets)

    sample_counts = Counter(row.value for row in sample_df.collect())
    assert sample_counts.total() == 3 * num_groups
    for value, count in Counter(values).items():
        assert sample_counts[value] / sample_counts.total() == pytest.approx(
            count / len(values), abs=0.015
        )
