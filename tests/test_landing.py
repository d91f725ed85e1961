"""Landed CSV checks against a straightforward line-by-line Python version."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from comparing import data_dir, rows_of
from turnout.operators import landing
from turnout.plans import landing_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables

UUID = re.compile(landing.UUID_PATTERN)
TS = re.compile(landing.TIMESTAMP_PATTERN)


def parse_csv(line):
    """Fields as (text, quoted), or None when a quote is not closed properly."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            if '"' in line[i:j]:
                return None
            fields.append((line[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1


def ts_ok(v):
    if not TS.match(v):
        return False
    body = re.sub(landing.OFFSET_PATTERN, "", v).replace(" ", "T")
    try:
        dt.datetime.fromisoformat(body)
    except ValueError:
        return False
    return True


def passes(kind, v):
    return {"uuid": lambda: bool(UUID.match(v)), "text": lambda: True, "country": lambda: 1 <= len(v) <= 3,
            "role": lambda: v in ("member", "admin", ""), "status": lambda: v in ("0", "1", "2", ""),
            "timestamp": lambda: ts_ok(v), "timestamp_local": lambda: ts_ok(v)}[kind]()


def first_failure(entity, line):
    cols = landing.ENTITY_COLUMNS[entity]
    fields = parse_csv(line)
    if fields is None or len(fields) != len(cols):
        return "*"
    for (name, kind, required), (text, quoted) in zip(cols, fields):
        if not quoted and text == "":
            if required:
                return name
            continue
        if not passes(kind, text):
            return name
    return None


def entity_of(file_name):
    return file_name.rsplit("/", 1)[-1].split("-", 1)[0]


# Made-up landed lines with odd quoting, case and values, for the test.
ODD_LINES = [
    ("landing/x/teams-1.csv", 1, "Team_ID , group_activity,COUNTRY_CODE,created_at,location"),
    ("landing/x/teams-1.csv", 2, 'AAAAAAAA-1111-2222-3333-444444444444,"chess, ""blitz""",SE ,2026-04-01 10:00:00+02'),
    ("landing/x/teams-1.csv", 3, 'aaaaaaaa-1111-2222-3333-444444444444,"",NOR,2026-04-01T10:00'),
    ("landing/x/teams-1.csv", 4, 'bbbbbbbb-1111-2222-3333-444444444444,,NOR,2026-04-01 10:00:00'),
    ("landing/x/teams-1.csv", 5, 'cccccccc-1111-2222-3333-444444444444,golf,NORW,01/04/2026 10:00'),
    ("landing/x/teams-1.csv", 6, '"dd"x,golf,NOR,2026-04-01 10:00:00'),
    ("landing/x/memberships-2.csv", 1, "membership_id,group_id,role_title,joined_at"),
    ("landing/x/memberships-2.csv", 2, "n/a,aaaaaaaa-1111-2222-3333-444444444444,Admin,2026-04-01 10:00:00Z"),
    ("landing/x/memberships-2.csv", 3, "eeeeeeee-1111-2222-3333-444444444444,aaaaaaaa-1111-2222-3333-444444444444,,"
                                       "2026-02-30 10:00:00"),
    ("landing/x/memberships-2.csv", 4, "ffffffff-1111-2222-3333-444444444444,aaaaaaaa-1111-2222-3333-444444444444,"
                                       "admin,2026-04-01 10:00:00.123456+00:00"),
    ("landing/x/event_rsvps-3.csv", 1, "event_rsvp_id,event_id,member_id,rsvp_status,responded_at"),
    ("landing/x/event_rsvps-3.csv", 2, "11111111-1111-2222-3333-444444444444,22222222-1111-2222-3333-444444444444,"
                                       "33333333-1111-2222-3333-444444444444,yes,2026-04-01 10:00:00"),
    ("landing/x/event_rsvps-3.csv", 3, "11111111-1111-2222-3333-444444444444,22222222-1111-2222-3333-444444444444"),
]


@pytest.fixture(scope="module")
def lines(spark):
    real = spark.read.parquet(f"{data_dir('sf0.01')}/export_lines.parquet")
    odd = spark.createDataFrame(ODD_LINES, real.schema)
    return real.unionByName(odd)


def test_value_errors_match_line_by_line_check(lines):
    got = {(r.file_name, r.line_number): (r.entity, r.column_name)
           for r in landing.value_errors(lines).collect()}
    want = {}
    for r in lines.collect():
        if r.line_number > 1 and entity_of(r.file_name) in landing.ENTITY_COLUMNS:
            f = first_failure(entity_of(r.file_name), r.line)
            if f is not None:
                want[(r.file_name, r.line_number)] = (entity_of(r.file_name), f)
    assert got == want
    assert got[("landing/x/teams-1.csv", 4)][1] == "group_activity"
    assert ("landing/x/teams-1.csv", 3) not in got


def test_schema_conformance(lines):
    got = {r.file_name: (r.n_header_columns, r.added_columns, r.missing_columns)
           for r in landing.schema_conformance(lines).collect()}
    want = {}
    for r in lines.collect():
        if r.line_number == 1 and entity_of(r.file_name) in landing.ENTITY_COLUMNS:
            names = [t.strip().lower() for t, _ in parse_csv(r.line)]
            expected = [c[0] for c in landing.ENTITY_COLUMNS[entity_of(r.file_name)]]
            want[r.file_name] = (len(names), [n for n in names if n not in expected],
                                 [n for n in expected if n not in names])
    assert got == want
    assert got["landing/x/teams-1.csv"] == (5, ["location"], [])


def test_key_conflicts(spark, lines, root):
    tables = read_tables(spark, root, SOURCE_TABLES)
    got = {(r.entity, r.record_key): (r.n_lines, r.in_table) for r in landing.key_conflicts(lines, tables).collect()}
    known = defaultdict(set)
    for e, t in landing.TARGET_TABLES.items():
        known[e] = {r[0] for r in tables[t].select(tables[t].columns[0]).collect()}
    counts = Counter()
    for r in lines.collect():
        e = entity_of(r.file_name)
        if r.line_number == 1 or e not in landing.ENTITY_COLUMNS:
            continue
        fields = parse_csv(r.line)
        if fields and len(fields) == len(landing.ENTITY_COLUMNS[e]) and UUID.match(fields[0][0]):
            counts[(e, fields[0][0].lower())] += 1
    want = {k: (n, k[1] in known[k[0]]) for k, n in counts.items() if n >= 2 or k[1] in known[k[0]]}
    assert got == want
    assert got[("teams", "aaaaaaaa-1111-2222-3333-444444444444")] == (2, False)


def test_csv_load_outcomes_and_rerun(spark, lines, root):
    store = TableStore(spark, new_run_dir(spark, "landing-test"))
    tables = read_tables(spark, root, SOURCE_TABLES)
    for name in SOURCE_TABLES:
        store.write(name, tables[name])
    before = {t: store.read(t).count() for t in SOURCE_TABLES}
    outcomes = {r.file_name: r for r in landing_jobs.load_landed(spark, lines, store).collect()}
    per_file = defaultdict(list)
    for r in lines.collect():
        if r.line_number > 1 and entity_of(r.file_name) in landing.ENTITY_COLUMNS:
            per_file[r.file_name].append(r.line)
    for f, ls in per_file.items():
        assert outcomes[f].n_data_lines == len(ls)
        assert outcomes[f].loaded == (outcomes[f].n_invalid_lines == 0)
    assert not outcomes["landing/x/teams-1.csv"].loaded
    added = {landing.TARGET_TABLES[entity_of(f)]: 0 for f in per_file}
    for f, o in outcomes.items():
        if o.loaded:
            added[landing.TARGET_TABLES[o.entity]] += o.n_data_lines
    for t in SOURCE_TABLES:
        assert store.read(t).count() == before[t] + added.get(t, 0)
    loaded_rsvps = store.read("event_rsvps")
    assert loaded_rsvps.where("event_rsvp_id <> lower(event_rsvp_id)").count() == 0
    quarantined = store.read(landing_jobs.QUARANTINE)
    rejected = {f for f, o in outcomes.items() if not o.loaded}
    assert quarantined.count() == len({(r.file_name, r.line_number) for r in lines.collect() if r.file_name in rejected})
    again = landing_jobs.load_landed(spark, lines, store).where("loaded").count()
    assert again == 0
    for t in SOURCE_TABLES:
        assert store.read(t).count() == before[t] + added.get(t, 0)


@pytest.mark.parametrize("appends", [0, 2, 5])
def test_a_stopped_load_is_finished_by_the_next(spark, appends):
    small = data_dir("sf0.001")
    lines, tables = read_table(spark, small, "export_lines"), read_tables(spark, small, SOURCE_TABLES)
    stores = [TableStore(spark, new_run_dir(spark, "stopped-landing")) for _ in range(2)]
    for store in stores:
        for name in SOURCE_TABLES:
            store.write(name, tables[name])
    whole, stopped = stores
    want = landing_jobs.load_landed(spark, lines, whole)
    append, left = stopped.append, iter(range(appends))
    stopped.append = lambda *a: append(*a) if next(left, None) is not None else 1 / 0
    with pytest.raises(ZeroDivisionError):
        landing_jobs.load_landed(spark, lines, stopped)
    stopped.append = append
    got = landing_jobs.load_landed(spark, lines, stopped).distinct()
    assert want.where("loaded").count() and rows_of(got) == rows_of(want)
    for name in (*SOURCE_TABLES, landing_jobs.QUARANTINE, landing_jobs.LEDGER):
        assert rows_of(stopped.read(name)) == rows_of(whole.read(name)), name


def test_activity_catalog_matches_python(spark, root):
    import unicodedata

    from turnout.operators import activity

    # Made-up activities: case, blanks, composed and decomposed accents, full-width letters.
    extra = ["  Café  Racing ", "café racing", "CAFÉ\tRACING", "", "   ", "Ｙｏｇａ", "yoga"]
    teams = spark.read.parquet(f"{root}/teams.parquet").select("group_activity")
    teams = teams.unionByName(spark.createDataFrame([(x,) for x in extra], "group_activity string"))
    got = {r.label: (r.n_teams, r.n_spellings) for r in activity.activity_catalog(teams).collect()}

    def label(t):
        return " ".join(unicodedata.normalize("NFKC", t).lower().split())

    raw = [r[0] for r in teams.collect()]
    want = {}
    for text, n in Counter(raw).items():
        lab = label(text)
        a, b = want.get(lab, (0, 0))
        want[lab] = (a + n, b + 1)
    assert got == want
    assert got["café racing"][1] >= 3 and "" in got


def test_rows_follow_their_header(spark):
    """Made-up files: columns moved, added and left out, and lines that can't be projected."""
    team, made = "00000000-0000-4000-8000-000000000001", "2024-05-01 10:00:00"
    files = {
        "teams-1.csv": ["Created_At,extra, TEAM_ID ,group_activity,country_code", f'{made},x,{team},"a, ""b""",NLD',
                        f"{made},x,{team},,NLDX", f'{made},x,{team},"open,NLD', f"{made},{team}"],
        "teams-2.csv": ["team_id,group_activity,created_at,team_id", f"{team},run,{made},other"],
        "other-1.csv": ["a", "1"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)] + [("teams-3.csv", 2, "x")]
    out = landing.conformed_lines(spark.createDataFrame(rows, "file_name string, line_number long, line string")).collect()
    good = {(r.file_name, r.line_number): (r.field_values, r.failed_columns) for r in out if r.reason is None}
    assert good == {
        ("teams-1.csv", 2): ([team, 'a, "b"', "NLD", made], []),
        ("teams-1.csv", 3): ([team, None, "NLDX", made], ["group_activity", "country_code"]),
        ("teams-2.csv", 2): ([team, "run", None, made], ["country_code"]),
    }
    assert {(r.file_name, r.line_number): r.reason for r in out if r.reason} == {
        ("teams-1.csv", 4): "open quote", ("teams-1.csv", 5): "number of fields differs from the header",
        ("other-1.csv", 2): "unknown entity", ("teams-3.csv", 2): "no header"}
