"""Small edge-case tables with boundary values, unusual strings, a skewed customer key and all-null columns.

All data here is synthetic, including the corrupted texts and files.
"""

from __future__ import annotations

import codecs
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DATA_TABLES = (
    "customer_files",
    "feed_rows",
    "subscribers",
    "score_requests",
    "risk_scores",
    "holdout_scores",
    "plan_replies",
    "warning_exports",
    "plan_exports",
)
REFERENCE_TABLES = ("model_features", "forest_nodes", "risk_policies")

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
BROKEN = "\N{REPLACEMENT CHARACTER}"
# The emoji sorts after the full-width letter by code point, but before it in UTF-16.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "yes",
    "Yes ",
    "it's",
    'a,"b"',
    "back\\slash",
    "${x}",
    "a\r\nb",
    "a\rb",
    "Ａ",
    "😀",
    "null",
    None,
]
NUMERIC_STRINGS = [
    "+1.",
    ".5",
    " 7 ",
    "1e2",
    "-3E-1",
    "1e999",
    "Infinity",
    "12d",
    "0x1p3",
    "１２",
    "1\n",
    "-",
    "",
    None,
]
REASONS = [
    WIDE_SPACE,
    "\n",
    "；",
    f" 甲；；{NO_BREAK}乙12、乙3、甲 ",
    "月付合同月付合同、账单拖欠",
    "长" * 101,
    "长" * 100,
    None,
]
PROBAS = [
    0.0,
    1.0,
    0.3,
    0.55,
    0.5,
    0.7,
    0.29996,
    0.54996,
    0.70004,
    0.70006,
    0.9485,
    0.00125,
    0.00135,
    0.15,
    1e-9,
]

_FRAGMENTS = [
    *["\n"] * 8,
    *" \t\r，.+-n%Z1239①٣（）：\"'`*一二三四对、好",
    *(WIDE_SPACE, NO_BREAK, BROKEN, "\N{LINE SEPARATOR}", "😀"),
    *"user assistant ``` ```json ** 1. 2. 3. 11. A. 1.2.3.4 60.5%4 贡献度 好好好 三、 二、".split(),
    *"针对 针对针对 优先 优先级 挽留 方案 服务服务 客户 核心 流失原因 措施 建议".split(),
]
_EDGE_CASE_REPLY_BODIES = [
    '{"choices": [{"message": {"content": 5}}]}',
    '{"choices": [{"message": {"content": {"text": "x"}}}]}',
    '{"choices": {"0": {"message": {"content": "x"}}}}',
    '{"choices": [{"message": {"content": "x"}}]} trailing',
    '{"choices": [{"message": {"content": "x"}}]}, {}',
    ' {"choices": [{"message": {"content": ""}}]}\n',
    "{'choices': [{'message': {'content': 'x'}}]}",
    '[{"choices": [{"message": {"content": "x"}}]}]',
    '{"id": 1, "id": 2, "choices": [{"message": {"content": "first", "content": "last"}}]}',
    '{"choices": [{"message": {"content": "x"}}]},"end of body"',
    '{"choices": [{"message": {"content": "x"}}]},"end of body"] [',
    "",
    None,
]

EDGE_CASE_FILES = {
    "a b+%41.csv": b"customerID,Churn\nA,Yes\n",
    "a.csv": b'\n\r\n CHURN ,customerid,Churn,,Monthly Charges,note,note\nNo,A,Yes,x,1,n,m\n\n,\n""\n \nNo,a\rb\n',
    "a-1.csv": b"Churn,customerID\nYes,A\nYes,",
    "bom.csv": '"customerID",Churn\r\nB,"line\r\n\r\nbreak, ""quoted"""\r\n'.encode(
        "utf-8-sig"
    ),
    "_under.csv": b"customerID,Churn\nQ,No\n",
    ".dot.csv": b"customerID,Churn\nR,No\n",
    "_notes/.hidden": b"",
    "bom_gbk.csv": codecs.BOM_UTF8
    + ("customerID,Churn,city\n" + "S,No,云杉市\n" * 9).encode("gbk"),
    "bom_latin1.csv": codecs.BOM_UTF8
    + ('"note,Churn,customerID\n' + 'x,No,"Zoé"\n' * 9).encode("latin1"),
    "bom_inside.csv": "customerID,Churn\n\N{ZERO WIDTH NO-BREAK SPACE}T,No\n".encode(
        "utf-8-sig"
    ),
    "bom_only.csv": "".encode("utf-8-sig"),
    "blank.csv": b"\n\r\n\n",
    "empty.csv": b"",
    "gbk.csv": ("customerID,Churn,city\n" + "C,No,\n" * 30 + "D,Yes,云杉市\n").encode(
        "gbk"
    ),
    "header_only.csv": b"customerID,Churn",
    "inches.csv": b'customerID,Churn,address\nE,No,5" pipe\nF,"No"t,"1\n2\n3\n4\n5\n6\n7\n8\n9\n0\n1\n2"\nG,No,x\n',
    "latin1.csv": ("customerID,Churn\n" + "H,No\n" * 30 + "René,Yes\n").encode(
        "latin1"
    ),
    "long_record.csv": b"customerID,Churn\n" + b"I,No\n" * 30 + b"J,No,more\n",
    "no_label.csv": b"customerID,Churn Flag\nK,1\n",
    "open_header.csv": b'customerID,"Churn\nL,No\n',
    "open_quote.csv": b'customerID,Churn\nM,"No\n' + b"N,No\n" * 30,
    "other.CSV": b"customerID,Churn\nO,No\n",
    "sub/deep.csv": b"customerID,Churn\nP,No\n",
}


def generate_garbled_text(rng: random.Random) -> str:
    """Generate random text from the artifacts found in LLM-generated plans."""
    return "".join(rng.choices(_FRAGMENTS, k=rng.randrange(25)))


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in DATA_TABLES + REFERENCE_TABLES
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}

    def inject_values(table_name: str, fraction: float, **choices: list) -> None:
        for row in rows[table_name]:
            row |= {
                name: rng.choice(values)
                for name, values in choices.items()
                if rng.random() < fraction
            }

    def inject_duplicates(table_name: str, *key_columns: str) -> None:
        """Deduplicate by key, then duplicate some rows once and one row many times."""
        distinct = list(
            {
                tuple(row[name] for name in key_columns): row
                for row in rows[table_name]
            }.values()
        )
        rows[table_name] = (
            distinct
            + rng.sample(distinct, len(distinct) // 10)
            + distinct[:1] * (len(distinct) // 2)
        )

    text_choices = dict.fromkeys(
        ("contract", "gender", "internet_service"), EDGE_CASE_TEXTS
    )
    inject_values(
        "subscribers",
        0.2,
        churn=EDGE_CASE_TEXTS,
        phone=["12", "007", *EDGE_CASE_TEXTS],
        address=EDGE_CASE_TEXTS,
        **text_choices,
    )
    inject_values(
        "subscribers",
        0.3,
        tenure=[-1, 11, 12, 23, 24, 36, 37, None],
        churn_reason=REASONS,
        city=[None, "ALL"],
    )
    inject_values(
        "subscribers",
        0.3,
        monthly_charges=[50.0, 60.0, 70.0, 75.0, 80.0, 100.0, 82.5, 83.5, -5.0, None],
    )
    inject_values(
        "subscribers",
        0.3,
        total_charges=NUMERIC_STRINGS,
        payment_method=[f"way {n}" for n in range(300)],
    )
    inject_values(
        "subscribers",
        1.0,
        streaming_tv=[None],
        partner=[None],
        support_calls=[None],
        senior_citizen=[1],
    )

    inject_values(
        "feed_rows",
        0.4,
        customer_id=["HOT"] * 20 + ["hot", "", None],
        churn=["TRUE", "1", *EDGE_CASE_TEXTS],
        **text_choices,
    )
    inject_values(
        "feed_rows",
        0.2,
        tenure=NUMERIC_STRINGS,
        monthly_charges=NUMERIC_STRINGS,
        source_name=["", "Ａ", "😀"],
    )
    inject_duplicates("feed_rows", "source_name", "line_no")

    first_request = rows["score_requests"][0]
    inject_values(
        "score_requests",
        0.4,
        customer_id=["HOT"] * 5 + [None],
        requested_at=[first_request["requested_at"]],
    )
    inject_values("score_requests", 0.1, **text_choices)
    inject_duplicates("score_requests", "request_id")

    inject_values("risk_scores", 0.5, churn_proba=PROBAS)
    inject_values("holdout_scores", 0.3, churn_proba=PROBAS)
    retained_id = next(
        row["customer_id"] for row in rows["subscribers"] if row["churn"] == "No"
    )
    rows["holdout_scores"] += [
        {"model_name": name, "customer_id": customer_id, "churn_proba": 0.5}
        for name, customer_id in (
            ("one label", retained_id),
            ("its twin", retained_id),
            ("no customers", "nobody"),
        )
    ]

    rows["plan_replies"] = [
        reply | {"reply_id": index}
        for index, reply in enumerate(rows["plan_replies"] * 30)
    ]
    for reply in rows["plan_replies"]:
        reply["reply_body"] = json.dumps(
            {"choices": [{"message": {"content": generate_garbled_text(rng)}}]}
        )
    scored_ids = [row["customer_id"] for row in rows["risk_scores"]]
    inject_values(
        "plan_replies", 0.1, reply_body=_EDGE_CASE_REPLY_BODIES, customer_id=scored_ids
    )
    inject_duplicates("plan_replies", "reply_id")

    rows["plan_exports"] = [
        plan | {"rank_no": index}
        for index, plan in enumerate(rows["plan_exports"] * 50)
    ]
    for plan in rows["plan_exports"]:
        plan["plan_text"] = generate_garbled_text(rng)
    plan_files = [
        "ai_retention_plans_a_20990101_000000.csv",
        "ai_retention_plans_b_20990101_000000.csv",
        "notes.csv",
    ]
    inject_values(
        "plan_exports",
        0.2,
        file_name=plan_files,
        plan_text=[None],
        churn_proba=[None, *PROBAS],
    )
    inject_values(
        "plan_exports",
        0.3,
        customer_id=["😀" * 7, None],
        reason_summary=REASONS,
        churn_reason=REASONS,
    )

    for index, entry in enumerate(rows["warning_exports"]):
        entry["rank_no"] = 2 * index
    warning_files = [
        "x_20250230_000000.csv",
        "x_20250101_240000.csv",
        "x_20250101_000060.csv",
        "_20240229_235959.csv",
    ]
    proba_texts = [
        "83.445%",
        "83.435%",
        "%5%0",
        " 7 % ",
        "0.12345",
        "1e-1%",
        "inf",
        "",
        None,
    ]
    inject_values("warning_exports", 0.05, file_name=warning_files)
    inject_values(
        "warning_exports",
        0.3,
        customer_id=[retained_id, None],
        proba_text=proba_texts,
        churn_reason=REASONS,
    )
    inject_values(
        "warning_exports", 0.3, risk_label=["HIGH", "high", "中高", "MEDIUM", None]
    )
    inject_values("warning_exports", 0.3, monthly_charges=[2.675, 2.665, None])

    received_at = rows["customer_files"][0]["received_at"]
    rows["customer_files"] += [
        {"file_path": path, "received_at": received_at, "file_bytes": data}
        for path, data in EDGE_CASE_FILES.items()
    ]

    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in DATA_TABLES + REFERENCE_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in REFERENCE_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
