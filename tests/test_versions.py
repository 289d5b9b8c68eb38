from logsieve.operators import versions
from logsieve.sources.inputs import INPUT_SCHEMAS
from tests.support import at, frame, rows


def model_objects(spark, objects):
    return frame(spark, INPUT_SCHEMAS["model_objects"], objects)


def test_parse_manifests_ignores_values_with_wrong_type(spark):
    expected_by_manifest = {
        '{"note": "a: \\"b", "more": ":", "anomaly_mode": "5", "rows_since_retrain": 5}': (
            "5",
            5,
        ),
        '{"note": "", "anomaly_mode": 5, "rows_since_retrain": "5"}': (None, 0),
        '{"anomaly_mode": "first", "anomaly_mode": "true", "rows_since_retrain": 5.0}': (
            "true",
            0,
        ),
        '{"anomaly_mode": true, "inner": {"rows_since_retrain": 5}}': (None, 0),
    }
    objects = (
        (f"v{version}/manifest.json", 1, at(), body)
        for version, body in enumerate(expected_by_manifest)
    )
    parsed_rows = rows(versions.parse_manifests(model_objects(spark, objects)))
    assert [row[1:3] for row in parsed_rows] == list(expected_by_manifest.values())


def test_current_version_is_highest_with_valid_manifest(spark):
    # Synthetic cases: two concatenated manifests, and one in a directory with a leading zero.
    manifests_by_dir = {
        "v9": "{}",
        "v10": "{}",
        "v11": "{}{}",
        "v012": "{}",
        "V13": "{}",
    }
    objects = (
        (f"{version_dir}/manifest.json", 1, at(), body)
        for version_dir, body in manifests_by_dir.items()
    )
    catalog_df = versions.build_model_catalog(model_objects(spark, objects))
    assert rows(
        catalog_df, "recency_rank", "model_version", "has_manifest", "is_current"
    ) == [
        (1, 12, False, False),
        (2, 11, False, False),
        (3, 10, True, True),
        (4, 9, True, False),
    ]


def test_out_of_order_versions_are_assigned_roles_by_version_number(spark):
    objects = (
        (f"v{version}/a", 1, at(minute))
        for minute, version in enumerate([5, 2, 4, 3, 6])
    )
    assert rows(versions.compute_role_intervals(model_objects(spark, objects))) == [
        ("latest", 5, at(0), at(4)),
        ("latest", 6, at(4), None),
        ("previous", 2, at(1), at(2)),
        ("previous", 4, at(2), at(4)),
        ("previous", 5, at(4), None),
    ]
