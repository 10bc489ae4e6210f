"""The wide CSV reader: a made-up table of 10,000 columns with dotted names."""

from __future__ import annotations

import os

from foldwise.plans.jobs import wide_csv_rows
from foldwise.session import scratch_dir


def test_wide_csv_with_dotted_names(spark):
    # Made-up rows: 50 specimens, 10,000 non-negative features, a string class.
    folder = scratch_dir(spark, "wide-csv")
    path = os.path.join(folder, "wide.csv")
    names = [f"MZ{j}.{j % 7}" for j in range(10_000)]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("sample_id,Class," + ",".join(names) + "\n")
        for i in range(50):
            label = "Cancer" if i % 3 == 0 else "Normal"
            fh.write(f"{100 + i},{label}," + ",".join(str((i * j) % 11 / 4) for j in range(10_000)) + "\n")
    rows = wide_csv_rows(spark, folder, id_col="sample_id", label_col="Class")
    first = rows.orderBy("row_id").first()
    assert first["row_id"] == 100 and first["raw_label"] == "Cancer" and first["label"] == 0.0
    assert len(first["x"]) == 10_000
    second = rows.where("row_id = 101").first()
    assert second["label"] == 1.0 and second["x"][3] == (1 * 3) % 11 / 4
