"""Jobs agree with their results stated in DuckDB SQL, on the generated
tables and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from frames import assert_same, duckdb_result

from shipshape.plans import manifest_profiles as mp
from shipshape.plans import manifest_rates as mr
from shipshape.plans import training as tr
from shipshape.streaming import aggregates as streams

CASES = [
    (mp.manifest_missing_values, mp.MISSING_VALUES_SQL, False),
    (mp.manifest_distinct_counts, mp.DISTINCT_COUNTS_SQL, False),
    (mp.manifest_incomplete_columns, mp.INCOMPLETE_COLUMNS_SQL, False),
    (mp.port_value_counts, mp.PORT_VALUE_COUNTS_SQL, True),
    (mp.age_value_counts, mp.AGE_VALUE_COUNTS_SQL, True),
    (mp.port_distinct_values, mp.PORT_DISTINCT_VALUES_SQL, True),
    (mp.port_mode, mp.PORT_MODE_SQL, False),
    (mp.age_mean, mp.AGE_MEAN_SQL, False),
    (mp.manifest_shape, mp.SHAPE_SQL, False),
    (mp.manifest_column_info, mp.COLUMN_INFO_SQL, False),
    (mp.manifest_describe_numeric, mp.DESCRIBE_NUMERIC_SQL, False),
    (mp.manifest_describe_all, mp.DESCRIBE_ALL_SQL, False),
    (mp.holdout_describe_all, mp.HOLDOUT_DESCRIBE_ALL_SQL, False),
    (mp.top_voyages, mp.TOP_VOYAGES_SQL, False),
    (mp.manifest_head, mp.HEAD_SQL, True),
    (mp.manifest_tail, mp.TAIL_SQL, True),
    (mp.first_passenger_sex, mp.FIRST_PASSENGER_SEX_SQL, False),
    (mp.sex_of_passenger, mp.SEX_OF_PASSENGER_SQL, False),
    (mp.fares_by_class, mp.FARES_BY_CLASS_SQL, False),
    (mr.survival_by_sex_class, mr.SURVIVAL_BY_SEX_CLASS_SQL, True),
    (mr.survival_by_port_class, mr.SURVIVAL_BY_PORT_CLASS_SQL, True),
    (mr.survival_by_voyage, mr.SURVIVAL_BY_VOYAGE_SQL, False),
    (mr.survival_by_voyage_class, mr.SURVIVAL_BY_VOYAGE_CLASS_SQL, True),
    (mr.survival_by_age_band, mr.SURVIVAL_BY_AGE_BAND_SQL, True),
    (mr.survival_by_fare_band, mr.SURVIVAL_BY_FARE_BAND_SQL, True),
    (mr.age_bands, mr.AGE_BANDS_SQL, False),
    (mr.manifest_correlations, mr.CORRELATION_MATRIX_SQL, False),
    (tr.fill_ports, tr.FILL_PORTS_SQL, False),
    (tr.fill_ages, tr.FILL_AGES_SQL, False),
    (tr.clean_manifest, tr.CLEAN_MANIFEST_SQL, False),
    (tr.missing_after_cleaning, tr.MISSING_AFTER_CLEANING_SQL, False),
    (tr.sex_levels, tr.SEX_LEVELS_SQL, True),
    (tr.holdout_codes, tr.HOLDOUT_CODES_SQL, False),
    (tr.encode_features, tr.ENCODE_FEATURES_SQL, False),
    (streams.stream_missing_values, mp.MISSING_VALUES_SQL, False),
    (streams.stream_rate_by_group, mr.SURVIVAL_BY_SEX_CLASS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, data_dir).toPandas()
    want = duckdb_result(data_dir, sql)
    assert_same(got, want, ordered=ordered)
