"""DuckDB SQL stating what the jobs return, over the feeds registered as views.

Each constant is a self-contained query over views named like the feed tables
(``intrabank``, ``kasoutgoing``, ...).  The SQL re-derives every result from
the raw rows independently of the Spark code: number parsing by regular
expressions and casts, the party fingerprint by a pure-SQL MurmurHash3 over
UTF-16 code units, components by recursive label passing, PageRank by a
recursive delta table, triangles by a three-way self-join.  The tests compare
each job with its query.

Hexadecimal floating-point amounts (``0x1p3``) are not read by the SQL parse;
the feeds hold none.
"""

from __future__ import annotations

_M = "4294967295"
_SEED = 0xF7CA7FD2


def _mul(x: str, k: int) -> str:
    return f"((({x}) * {k}) & {_M})"


def _rotl(x: str, r: int) -> str:
    # DuckDB gives <<, >>, | and & one precedence level, so every step is bracketed
    return f"((((({x}) << {r})) | ((({x}) >> {32 - r}))) & {_M})"


def _scramble(x: str) -> str:
    # signed forms of 0xCC9E2D51 and 0x1B873593
    return _mul(_rotl(_mul(x, -862048943), 15), 461845907)


def _mix(h: str, x: str) -> str:
    return f"(({_rotl(f'xor({h}, {_scramble(x)})', 13)} * 5 + 3864292196) & {_M})"


def _murmur(units: str) -> str:
    """Murmur3 x86-32 (unsigned result) of a list of UTF-16 code units."""
    n = f"len({units})"
    blocks = f"list_transform(range(0, {n} // 2), lambda i: {units}[2 * i + 1] * 65536 + {units}[2 * i + 2])"
    body = f"list_reduce({blocks}, lambda h, x: {_mix('h', 'x')}, {_SEED}::BIGINT)"
    tail = f"CASE WHEN {n} % 2 = 1 THEN xor({body}, {_scramble(f'{units}[{n}]')}) ELSE {body} END"
    # finaliser, each step bound once through a one-element list
    h0 = f"xor({tail}, {n})"
    h1 = f"list_transform([{h0}], lambda a: {_mul('xor(a, a >> 16)', -2048144789)})[1]"
    h2 = f"list_transform([{h1}], lambda b: {_mul('xor(b, b >> 13)', -1028477387)})[1]"
    return f"list_transform([{h2}], lambda c: xor(c, c >> 16))[1]"


def _units(s: str) -> str:
    """UTF-16 code units of a text (code points above U+FFFF split into surrogates)."""
    cp = f"unicode(substr({s}, i, 1))::BIGINT"
    return (
        f"flatten(list_transform(range(1, length({s}) + 1), lambda i: list_transform([{cp}], lambda c: "
        f"CASE WHEN c > 65535 THEN [55296 + ((c - 65536) >> 10), 56320 + ((c - 65536) & 1023)] ELSE [c] END)[1]))"
    )


def fingerprint_sql(s: str) -> str:
    """Signed 64-bit fingerprint of text expression ``s``; 0 for null or empty."""
    u = _units(s)
    hi = f"list_transform([{_murmur(u)}], lambda p: CASE WHEN p >= 2147483648 THEN p - 4294967296 ELSE p END)[1]"
    lo = _murmur(f"list_reverse({u})")
    return f"(CASE WHEN {s} IS NULL OR {s} = '' THEN 0::BIGINT ELSE ({hi}) * 4294967296 + ({lo}) END)"


def party_id_sql(key: str) -> str:
    return f"(CASE WHEN {key} IS NULL OR {key} = '' THEN 0::BIGINT ELSE {fingerprint_sql(chr(39) + 'Intrabank' + chr(39) + ' || ' + key)} END)"


def parse_long_sql(t: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END, 0)"


_AMOUNT_PATTERN = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|NaN|Infinity)"


def _trimmed(t: str) -> str:
    return f"regexp_replace(regexp_replace({t}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"


def readable_amount_sql(t: str) -> str:
    return f"coalesce(regexp_full_match({_trimmed(t)}, '{_AMOUNT_PATTERN}'), false)"


def parse_double_sql(t: str) -> str:
    return (
        f"coalesce(CASE WHEN {readable_amount_sql(t)} "
        f"THEN TRY_CAST(regexp_replace({_trimmed(t)}, '[fFdD]$', '') AS DOUBLE) END, 0.0)"
    )


def _side(account: str, identifiers: list[str], name: str, record_account: bool, gate: str) -> dict[str, str]:
    """Party columns of one side, as SQL expressions over a feed row."""
    acct = f"coalesce({account}, 0)::BIGINT"
    tiers = [acct] + [parse_long_sql(i) for i in identifiers]
    key = "CASE " + " ".join(f"WHEN {t} <> 0 THEN CAST({t} AS VARCHAR)" for t in tiers) + f" ELSE {name} END"
    return {
        "id": f"CASE WHEN {gate} THEN {party_id_sql(f'({key})')} ELSE 0 END",
        "hasaccount": f"CASE WHEN {gate} AND {acct} <> 0 THEN 1 ELSE 0 END",
        "accountnumber": (f"CASE WHEN {gate} AND {acct} <> 0 THEN {acct} ELSE 0 END" if record_account else "0::BIGINT"),
        "name": f"CASE WHEN {gate} THEN {name} END",
    }


INTRABANK_GATE_SQL = "(coalesce(sendermoneytransfertype = 1, false) OR coalesce(receivermoneytransfertype = 1, false))"
KASOUTGOING_GATE_SQL = "(coalesce(state, 0) = 2)"


def _transfer_select(source: dict, target: dict, amount: str, tag: str, rowid: str, table: str) -> str:
    cols = [f"{source[f]} AS source{f}" for f in ("id", "hasaccount", "accountnumber", "name")]
    cols += [f"{target[f]} AS target{f}" for f in ("id", "hasaccount", "accountnumber", "name")]
    cols += [f"{parse_double_sql(amount)} AS weight", f"'{tag}' AS resource", f"{rowid}::BIGINT AS resourceid"]
    return f"SELECT {', '.join(cols)} FROM {table}"


TRANSFERS_INTRABANK_SQL = _transfer_select(
    _side("senderaccountnumber", ["sendertaxnumber", "senderphone"], "sendername", False, INTRABANK_GATE_SQL),
    _side("receiveraccountnumber", ["receivertaxnumber", "receiverphone"], "receivername", False, INTRABANK_GATE_SQL),
    "totalamount",
    "Intrabank",
    "moneytransferid",
    "intrabank",
)

TRANSFERS_KASOUTGOING_SQL = _transfer_select(
    _side("paymentaccountnumber", ["senderaccountnumber", "senderidentitynumber"], "sendername", True, KASOUTGOING_GATE_SQL),
    _side(
        "paymentaccountnumber", ["receiveraccountnumber", "receiveridentitynumber"], "receivername", True, KASOUTGOING_GATE_SQL
    ),
    "amount",
    "Kasoutgoing",
    "outgoindid",
    "kasoutgoing",
)

_UNRESOLVED = {"id": "0::BIGINT", "hasaccount": "0", "accountnumber": "0::BIGINT", "name": "NULL::VARCHAR"}


def _stub_sql(table: str, tag: str, rowid: str) -> str:
    return _transfer_select(_UNRESOLVED, _UNRESOLVED, "amount", tag, rowid, table)


TRANSFERS_KASINCOMING_SQL = _stub_sql("kasincoming", "Kasincoming", "incomingid")
TRANSFERS_OUTGOINGGOLD_SQL = _stub_sql("outgoinggold", "Outgoinggold", "outgoinggoldid")
TRANSFERS_INCOMINGGOLD_SQL = _stub_sql("incominggold", "Incominggold", "incominggoldid")
TRANSFERS_CHEQUE_SQL = _stub_sql("cheque", "Cheque", "chequeid")
TRANSFERS_MONEYGRAM_SQL = _stub_sql("moneygram", "Moneygram", "transactionid")

_EDGES_CTE = (
    f"WITH t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}), "
    "e AS (SELECT sourceid, targetid, weight, resource, resourceid FROM t WHERE sourceid <> 0 AND targetid <> 0)"
)
_VERTEX_ROWS = (
    "SELECT sourceid AS vertexid, sourcehasaccount AS vertexhasaccount, sourceaccountnumber AS vertexaccountnumber, "
    "sourcename AS vertexname FROM t UNION ALL SELECT targetid, targethasaccount, targetaccountnumber, targetname FROM t"
)

PROJECT_EDGES_SQL = f"SELECT sourceid, targetid, weight, resource, resourceid FROM ({TRANSFERS_INTRABANK_SQL})"
EXPLODE_VERTICES_SQL = f"WITH t AS ({TRANSFERS_INTRABANK_SQL}) {_VERTEX_ROWS}"
UNION_EDGES_SQL = (
    f"WITH t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}) "
    "SELECT sourceid, targetid, weight, resource, resourceid FROM t"
)
UNION_VERTICES_SQL = f"WITH t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}) {_VERTEX_ROWS}"
VALID_EDGES_SQL = f"{_EDGES_CTE} SELECT * FROM e"
VALID_VERTICES_SQL = (
    f"WITH t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}) "
    f"SELECT * FROM ({_VERTEX_ROWS}) WHERE vertexid <> 0"
)
DISTINCT_VERTICES_SQL = f"SELECT DISTINCT * FROM ({VALID_VERTICES_SQL})"
EDGE_COUNT_SQL = f"{_EDGES_CTE} SELECT count(*)::BIGINT AS edges FROM e"
GRAPH_EDGES_SQL = f"{_EDGES_CTE} SELECT sourceid, targetid, weight FROM e"
GRAPH_VERTICES_SQL = f"{_EDGES_CTE} SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e"

# Components: pass a label along symmetric edges only where it lowers the neighbour's.
CONNECTED_COMPONENTS_SQL = (
    f"WITH RECURSIVE t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}), "
    "e AS (SELECT sourceid, targetid FROM t WHERE sourceid <> 0 AND targetid <> 0), "
    "s AS (SELECT DISTINCT sourceid AS a, targetid AS b FROM e UNION SELECT targetid, sourceid FROM e), "
    "v AS (SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e), "
    "reach(vertexid, label) AS (SELECT vertexid, vertexid FROM v "
    "UNION SELECT s.b, r.label FROM reach r JOIN s ON s.a = r.vertexid WHERE r.label < s.b) "
    "SELECT vertexid, min(label) AS componentid FROM reach GROUP BY vertexid"
)
COMPONENT_LOOKUP_SQL = (
    f"SELECT CAST(vertexid AS VARCHAR) AS key, CAST(componentid AS VARCHAR) AS value FROM ({CONNECTED_COMPONENTS_SQL})"
)
COMPONENT_MEMBERS_SQL = (
    f"SELECT componentid, list_sort(list(vertexid)) AS members FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY componentid"
)

INTRABANK_COMPONENT_SIZES_SQL = (
    f"WITH RECURSIVE t AS ({TRANSFERS_INTRABANK_SQL}), "
    "e AS (SELECT sourceid, targetid FROM t WHERE sourceid <> 0 AND targetid <> 0), "
    "s AS (SELECT DISTINCT sourceid AS a, targetid AS b FROM e UNION SELECT targetid, sourceid FROM e), "
    "v AS (SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e), "
    "reach(vertexid, label) AS (SELECT vertexid, vertexid FROM v "
    "UNION SELECT s.b, r.label FROM reach r JOIN s ON s.a = r.vertexid WHERE r.label < s.b), "
    "c AS (SELECT vertexid, min(label) AS componentid FROM reach GROUP BY vertexid) "
    "SELECT componentid, count(*)::BIGINT AS size FROM c GROUP BY componentid"
)

# PageRank: deltas per round; a vertex sends only while its delta exceeds the tolerance.
PAGERANK_SQL = (
    f"WITH RECURSIVE t AS ({TRANSFERS_INTRABANK_SQL} UNION ALL {TRANSFERS_KASOUTGOING_SQL}), "
    "e AS (SELECT sourceid, targetid FROM t WHERE sourceid <> 0 AND targetid <> 0), "
    "v AS (SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e), "
    "deg AS (SELECT sourceid, count(*) AS d FROM e GROUP BY sourceid), "
    "l AS (SELECT e.sourceid, e.targetid, count(*)::DOUBLE / any_value(deg.d) AS share "
    "FROM e JOIN deg USING (sourceid) GROUP BY e.sourceid, e.targetid), "
    "d(r, vertexid, delta) AS (SELECT 0, vertexid, 0.15::DOUBLE FROM v "
    "UNION ALL SELECT any_value(d.r) + 1, l.targetid, 0.85 * sum(d.delta * l.share) "
    "FROM d JOIN l ON l.sourceid = d.vertexid WHERE d.delta > 0.0001 GROUP BY l.targetid), "
    "rk AS (SELECT vertexid, sum(delta) AS rank FROM d GROUP BY vertexid) "
    "SELECT vertexid, rank * (SELECT count(*) FROM rk) / (SELECT sum(rank) FROM rk) AS rank FROM rk"
)

# Triangles: three-way self-join of the simple undirected edges.
TRIANGLE_COUNT_SQL = (
    f"{_EDGES_CTE}, "
    "u AS (SELECT DISTINCT least(sourceid, targetid) AS a, greatest(sourceid, targetid) AS b "
    "FROM e WHERE sourceid <> targetid), "
    "tri AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON y.a = x.b JOIN u z ON z.a = x.a AND z.b = y.b), "
    "c AS (SELECT p AS vertexid FROM tri UNION ALL SELECT q FROM tri UNION ALL SELECT r FROM tri), "
    "v AS (SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e) "
    "SELECT v.vertexid, CAST(count(c.vertexid) AS INTEGER) AS triangles FROM v LEFT JOIN c USING (vertexid) "
    "GROUP BY v.vertexid"
)
HUBS_SQL = f"SELECT * FROM ({TRIANGLE_COUNT_SQL}) WHERE triangles > 0"
APPROX_TRIANGLE_TOTAL_SQL = f"SELECT coalesce(sum(triangles), 0)::DOUBLE / 3 AS estimate FROM ({TRIANGLE_COUNT_SQL})"

FINGERPRINT_KEYS_SQL = (
    "WITH k AS (SELECT sendername AS key FROM intrabank UNION SELECT receivername FROM intrabank) "
    f"SELECT key, {fingerprint_sql('key')} AS fingerprint FROM k WHERE key IS NOT NULL"
)
ASSIGN_PARTY_IDS_SQL = (
    "WITH k AS (SELECT senderaccountnumber::BIGINT AS accountnumber FROM intrabank "
    "UNION SELECT receiveraccountnumber FROM intrabank) "
    f"SELECT accountnumber, {party_id_sql('CAST(accountnumber AS VARCHAR)')} AS partyid FROM k "
    "WHERE accountnumber IS NOT NULL"
)
NORMALIZE_IDENTIFIERS_SQL = (
    "SELECT moneytransferid, coalesce(senderaccountnumber, 0)::BIGINT AS senderaccount, "
    f"{parse_long_sql('sendertaxnumber')} AS sendertax, {parse_long_sql('senderphone')} AS senderphone, "
    "coalesce(receiveraccountnumber, 0)::BIGINT AS receiveraccount, "
    f"{parse_long_sql('receivertaxnumber')} AS receivertax, {parse_long_sql('receiverphone')} AS receiverphone "
    "FROM intrabank"
)
NORMALIZE_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{tag}' AS resource, {rowid}::BIGINT AS resourceid, {col} AS amount, {parse_double_sql(col)} AS weight "
    f"FROM {table}"
    for table, tag, rowid, col in (
        ("intrabank", "Intrabank", "moneytransferid", "totalamount"),
        ("kasoutgoing", "Kasoutgoing", "outgoindid", "amount"),
        ("kasincoming", "Kasincoming", "incomingid", "amount"),
        ("outgoinggold", "Outgoinggold", "outgoinggoldid", "amount"),
        ("incominggold", "Incominggold", "incominggoldid", "amount"),
        ("cheque", "Cheque", "chequeid", "amount"),
        ("moneygram", "Moneygram", "transactionid", "amount"),
    )
)
GATE_TRANSFER_TYPE_SQL = f"SELECT moneytransferid, {INTRABANK_GATE_SQL} AS passes FROM intrabank"
GATE_PAYMENT_STATE_SQL = f"SELECT outgoindid, {KASOUTGOING_GATE_SQL} AS passes FROM kasoutgoing"
RESOLVE_PARTIES_SQL = (
    lambda s, r: "SELECT moneytransferid, "
    + ", ".join(f"{s[f]} AS source{f}" for f in ("id", "hasaccount", "accountnumber", "name"))
    + ", "
    + ", ".join(f"{r[f]} AS target{f}" for f in ("id", "hasaccount", "accountnumber", "name"))
    + " FROM intrabank"
)(
    _side("senderaccountnumber", ["sendertaxnumber", "senderphone"], "sendername", False, "true"),
    _side("receiveraccountnumber", ["receivertaxnumber", "receiverphone"], "receivername", False, "true"),
)
ALL_CHANNEL_TRANSFERS_SQL = " UNION ALL ".join(
    [
        TRANSFERS_INTRABANK_SQL,
        TRANSFERS_KASOUTGOING_SQL,
        TRANSFERS_KASINCOMING_SQL,
        TRANSFERS_OUTGOINGGOLD_SQL,
        TRANSFERS_INCOMINGGOLD_SQL,
        TRANSFERS_CHEQUE_SQL,
        TRANSFERS_MONEYGRAM_SQL,
    ]
)

PAIR_FLOWS_SQL = (
    f"{_EDGES_CTE} SELECT sourceid, targetid, count(*)::BIGINT AS transfers, sum(weight) AS totalweight "
    "FROM e GROUP BY sourceid, targetid"
)
PARTY_DEGREES_SQL = (
    f"{_EDGES_CTE}, ends AS (SELECT sourceid AS vertexid, true AS out, weight FROM e "
    "UNION ALL SELECT targetid, false, weight FROM e) "
    "SELECT vertexid, count(*) FILTER (WHERE out)::BIGINT AS outdegree, count(*) FILTER (WHERE NOT out)::BIGINT AS indegree, "
    "coalesce(sum(weight) FILTER (WHERE out), 0.0) AS outweight, coalesce(sum(weight) FILTER (WHERE NOT out), 0.0) AS inweight "
    "FROM ends GROUP BY vertexid"
)
SELF_LOOP_SUMMARY_SQL = (
    f"{_EDGES_CTE} SELECT resource, count(*)::BIGINT AS edges, count(*) FILTER (WHERE sourceid = targetid)::BIGINT AS selfloops, "
    "(count(*) FILTER (WHERE sourceid = targetid))::DOUBLE / count(*) AS share FROM e GROUP BY resource"
)
CROSS_CHANNEL_PARTIES_SQL = (
    f"{_EDGES_CTE}, ends AS (SELECT sourceid AS vertexid, resource FROM e "
    "UNION ALL SELECT targetid, resource FROM e WHERE targetid <> sourceid) "
    "SELECT vertexid, count(*) FILTER (WHERE resource = 'Intrabank')::BIGINT AS intrabankedges, "
    "count(*) FILTER (WHERE resource = 'Kasoutgoing')::BIGINT AS kasoutgoingedges FROM ends GROUP BY vertexid "
    "HAVING count(*) FILTER (WHERE resource = 'Intrabank') > 0 AND count(*) FILTER (WHERE resource = 'Kasoutgoing') > 0"
)
COMPONENT_SIZES_SQL = (
    f"WITH c AS ({CONNECTED_COMPONENTS_SQL}), g AS ({GRAPH_EDGES_SQL}) "
    "SELECT c.componentid, count(DISTINCT c.vertexid)::BIGINT AS vertices, "
    "(SELECT count(*) FROM g JOIN c c2 ON c2.vertexid = g.sourceid WHERE c2.componentid = c.componentid)::BIGINT AS edges, "
    "coalesce((SELECT sum(weight) FROM g JOIN c c2 ON c2.vertexid = g.sourceid WHERE c2.componentid = c.componentid), 0.0) "
    "AS totalweight FROM c GROUP BY c.componentid"
)


def _feed_dups(table: str, tag: str, rowid: str) -> str:
    return (
        f"SELECT '{tag}' AS resource, {rowid}::BIGINT AS resourceid, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions "
        f"FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {rowid} HAVING sum(n) > 1"
    )


DUPLICATE_FEED_ROWS_SQL = " UNION ALL ".join(
    _feed_dups(t, tag, rowid)
    for t, tag, rowid in (
        ("intrabank", "Intrabank", "moneytransferid"),
        ("kasoutgoing", "Kasoutgoing", "outgoindid"),
        ("kasincoming", "Kasincoming", "incomingid"),
        ("outgoinggold", "Outgoinggold", "outgoinggoldid"),
        ("incominggold", "Incominggold", "incominggoldid"),
        ("cheque", "Cheque", "chequeid"),
        ("moneygram", "Moneygram", "transactionid"),
    )
)

UNRESOLVED_TRANSFERS_SQL = (
    f"WITH t AS (SELECT *, {INTRABANK_GATE_SQL} AS passes FROM intrabank), "
    f"k AS (SELECT *, {KASOUTGOING_GATE_SQL} AS passes FROM kasoutgoing), "
    f"ti AS ({TRANSFERS_INTRABANK_SQL.replace(' FROM intrabank', ', passes FROM t')}), "
    f"tk AS ({TRANSFERS_KASOUTGOING_SQL.replace(' FROM kasoutgoing', ', passes FROM k')}), "
    "a AS (SELECT * FROM ti UNION ALL SELECT * FROM tk) "
    "SELECT resource, resourceid, CASE WHEN NOT passes THEN 'gate' WHEN sourceid = 0 AND targetid = 0 THEN 'both' "
    "WHEN sourceid = 0 THEN 'source' ELSE 'target' END AS reason FROM a WHERE sourceid = 0 OR targetid = 0"
)

STREAM_INTRABANK_EDGES_SQL = f"SELECT * FROM ({PROJECT_EDGES_SQL}) WHERE sourceid <> 0 AND targetid <> 0"
STREAM_VERTEX_MERGE_SQL = f"SELECT DISTINCT * FROM ({EXPLODE_VERTICES_SQL}) WHERE vertexid <> 0"
STREAM_COMPONENT_UPDATES_SQL = (
    f"WITH RECURSIVE t AS ({TRANSFERS_INTRABANK_SQL}), "
    "e AS (SELECT sourceid, targetid FROM t WHERE sourceid <> 0 AND targetid <> 0), "
    "s AS (SELECT DISTINCT sourceid AS a, targetid AS b FROM e UNION SELECT targetid, sourceid FROM e), "
    "v AS (SELECT sourceid AS vertexid FROM e UNION SELECT targetid FROM e), "
    "reach(vertexid, label) AS (SELECT vertexid, vertexid FROM v "
    "UNION SELECT s.b, r.label FROM reach r JOIN s ON s.a = r.vertexid WHERE r.label < s.b) "
    "SELECT vertexid, min(label) AS componentid FROM reach GROUP BY vertexid"
)

PAGERANK_ROUNDS_SQL = (
    PAGERANK_SQL.split(", rk AS")[0] + " SELECT coalesce(max(r), 0)::INTEGER AS rounds FROM d"
)

_FEEDS = (
    ("intrabank", "Intrabank", "moneytransferid", "totalamount", INTRABANK_GATE_SQL, TRANSFERS_INTRABANK_SQL),
    ("kasoutgoing", "Kasoutgoing", "outgoindid", "amount", KASOUTGOING_GATE_SQL, TRANSFERS_KASOUTGOING_SQL),
    ("kasincoming", "Kasincoming", "incomingid", "amount", "false", None),
    ("outgoinggold", "Outgoinggold", "outgoinggoldid", "amount", "false", None),
    ("incominggold", "Incominggold", "incominggoldid", "amount", "false", None),
    ("cheque", "Cheque", "chequeid", "amount", "false", None),
    ("moneygram", "Moneygram", "transactionid", "amount", "false", None),
)


def _quality_row(table, tag, rowid, amount, gate, transfers) -> str:
    edges = f"(SELECT count(*) FROM ({transfers}) WHERE sourceid <> 0 AND targetid <> 0)" if transfers else "0"
    return (
        f"SELECT '{tag}' AS resource, (SELECT count(*) FROM {table})::BIGINT AS rows, "
        f"(SELECT count(DISTINCT {rowid}) FROM {table})::BIGINT AS distinctids, "
        f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS exactrepeats, "
        f"(SELECT count(*) FROM {table} WHERE NOT {readable_amount_sql(amount)})::BIGINT AS badamounts, "
        f"(SELECT count(*) FROM {table} WHERE {gate})::BIGINT AS passed, {edges}::BIGINT AS edges"
    )


FEED_QUALITY_REPORT_SQL = " UNION ALL ".join(_quality_row(*f) for f in _FEEDS)

VERTEX_PROFILES_SQL = (
    f"WITH dv AS ({DISTINCT_VERTICES_SQL}), gv AS ({GRAPH_VERTICES_SQL}) "
    "SELECT vertexid, max(vertexhasaccount)::INTEGER AS hasaccount, "
    "coalesce(list_distinct(list(vertexaccountnumber) FILTER (WHERE vertexaccountnumber <> 0)), []) AS accountnumbers, "
    "coalesce(list_distinct(list(vertexname) FILTER (WHERE vertexname IS NOT NULL)), []) AS names, "
    "vertexid IN (SELECT vertexid FROM gv) AS ingraph FROM dv GROUP BY vertexid"
)
HUB_PROFILES_SQL = (
    f"SELECT h.vertexid, h.triangles, p.hasaccount, p.accountnumbers, p.names "
    f"FROM ({HUBS_SQL}) h JOIN ({VERTEX_PROFILES_SQL}) p USING (vertexid)"
)
ANALYZE_GRAPH_SQL = (
    f"SELECT c.vertexid, c.componentid, p.rank, t.triangles FROM ({CONNECTED_COMPONENTS_SQL}) c "
    f"JOIN ({PAGERANK_SQL}) p USING (vertexid) JOIN ({TRIANGLE_COUNT_SQL}) t USING (vertexid)"
)
GRAPH_SUMMARY_SQL = (
    f"WITH e AS ({VALID_EDGES_SQL}), dv AS ({DISTINCT_VERTICES_SQL}), c AS ({CONNECTED_COMPONENTS_SQL}), "
    f"t AS ({TRIANGLE_COUNT_SQL}), pr AS ({PAGERANK_ROUNDS_SQL}), "
    "cs AS (SELECT componentid, count(*) AS n FROM c GROUP BY componentid) "
    "SELECT (SELECT count(*) FROM e)::BIGINT AS edges, "
    "(SELECT count(*) FROM e WHERE sourceid = targetid)::BIGINT AS selfloops, "
    "(SELECT count(*) FROM dv)::BIGINT AS vertexrows, (SELECT count(DISTINCT vertexid) FROM dv)::BIGINT AS vertexids, "
    "(SELECT count(*) FROM c)::BIGINT AS graphvertices, (SELECT count(*) FROM cs)::BIGINT AS components, "
    "(SELECT coalesce(max(n), 0) FROM cs)::BIGINT AS largestcomponent, "
    "(SELECT coalesce(sum(triangles), 0) // 3 FROM t)::BIGINT AS triangles, "
    "(SELECT count(*) FROM t WHERE triangles > 0)::BIGINT AS hubs, (SELECT rounds FROM pr) AS pagerankrounds"
)

ORACLE_SQL: dict[str, str] = {
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "vertex_profiles": VERTEX_PROFILES_SQL,
    "hub_profiles": HUB_PROFILES_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "save_edges": VALID_EDGES_SQL,
    "save_vertices": DISTINCT_VERTICES_SQL,
    "save_components": CONNECTED_COMPONENTS_SQL,
    "save_ranks": PAGERANK_SQL,
    "save_hubs": HUBS_SQL,
    "export_lookup": COMPONENT_LOOKUP_SQL,
    "prepare_graph": VALID_EDGES_SQL,
    "analyze_graph": ANALYZE_GRAPH_SQL,
    "run_all": ANALYZE_GRAPH_SQL,
    "stream_intrabank_edges": STREAM_INTRABANK_EDGES_SQL,
    "stream_vertex_merge": STREAM_VERTEX_MERGE_SQL,
    "stream_component_updates": STREAM_COMPONENT_UPDATES_SQL,
    "fingerprint_keys": FINGERPRINT_KEYS_SQL,
    "assign_party_ids": ASSIGN_PARTY_IDS_SQL,
    "normalize_identifiers": NORMALIZE_IDENTIFIERS_SQL,
    "normalize_amounts": NORMALIZE_AMOUNTS_SQL,
    "gate_transfer_type": GATE_TRANSFER_TYPE_SQL,
    "gate_payment_state": GATE_PAYMENT_STATE_SQL,
    "resolve_parties": RESOLVE_PARTIES_SQL,
    "transfers_intrabank": TRANSFERS_INTRABANK_SQL,
    "transfers_kasoutgoing": TRANSFERS_KASOUTGOING_SQL,
    "transfers_kasincoming": TRANSFERS_KASINCOMING_SQL,
    "transfers_outgoinggold": TRANSFERS_OUTGOINGGOLD_SQL,
    "transfers_incominggold": TRANSFERS_INCOMINGGOLD_SQL,
    "transfers_cheque": TRANSFERS_CHEQUE_SQL,
    "transfers_moneygram": TRANSFERS_MONEYGRAM_SQL,
    "all_channel_transfers": ALL_CHANNEL_TRANSFERS_SQL,
    "project_edges": PROJECT_EDGES_SQL,
    "explode_vertices": EXPLODE_VERTICES_SQL,
    "union_edges": UNION_EDGES_SQL,
    "union_vertices": UNION_VERTICES_SQL,
    "valid_edges": VALID_EDGES_SQL,
    "valid_vertices": VALID_VERTICES_SQL,
    "distinct_vertices": DISTINCT_VERTICES_SQL,
    "edge_count": EDGE_COUNT_SQL,
    "graph_edges": GRAPH_EDGES_SQL,
    "graph_vertices": GRAPH_VERTICES_SQL,
    "connected_components": CONNECTED_COMPONENTS_SQL,
    "component_lookup": COMPONENT_LOOKUP_SQL,
    "component_members": COMPONENT_MEMBERS_SQL,
    "intrabank_component_sizes": INTRABANK_COMPONENT_SIZES_SQL,
    "pagerank": PAGERANK_SQL,
    "triangle_count": TRIANGLE_COUNT_SQL,
    "hubs": HUBS_SQL,
    "approx_triangle_total": APPROX_TRIANGLE_TOTAL_SQL,
    "pair_flows": PAIR_FLOWS_SQL,
    "party_degrees": PARTY_DEGREES_SQL,
    "self_loop_summary": SELF_LOOP_SUMMARY_SQL,
    "cross_channel_parties": CROSS_CHANNEL_PARTIES_SQL,
    "component_sizes": COMPONENT_SIZES_SQL,
    "duplicate_feed_rows": DUPLICATE_FEED_ROWS_SQL,
    "unresolved_transfers": UNRESOLVED_TRANSFERS_SQL,
}
