"""Tests for the README example that builds groups from exported files. All personal data is synthetic."""

import json
import re
from pathlib import Path

from tests.support import rows


def test_readme_operator_example_runs(spark, tmp_path):
    fields = {
        "FNAME": "First Name",
        "LNAME": "Last Name",
        "EMAIL2": "Email Address 2",
        "COMPANY": "Company",
    }
    catalog = {
        "merge_fields": [{"tag": tag, "name": name} for tag, name in fields.items()]
    }
    members = [
        {
            "id": f"m{i}",
            "email_address": f"P{i}@example.com",
            "status": "subscribed",
            "merge_fields": {"COMPANY": "A"},
        }
        for i in range(12)
    ]
    topics = ["M.L. models, Online risk", "Payouts", "payouts"]
    csv_lines = ["Timestamp,Email Address,What topics do you find interesting?"]
    csv_lines += [
        f'9/3/2017 8:05:00,p{i}@example.com,"{topics[i % 3]}"' for i in range(13)
    ]
    (tmp_path / "fields.json").write_text(json.dumps(catalog))
    (tmp_path / "members.jsonl").write_text("\n".join(map(json.dumps, members)))
    (tmp_path / "answers.csv").write_text("\n".join(csv_lines))

    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = next(
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "/exports" in code
    )
    namespace = {"spark": spark}
    exec(example.replace("/exports", str(tmp_path)), namespace)
    assert rows(namespace["grouped"].groupBy("group_no").count()) == [
        (1, 4),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
