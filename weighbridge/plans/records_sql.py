"""DuckDB reference queries for the record and document jobs."""

RECORDS = """
    SELECT row_id, pos::INT AS pos, header_id, list_name,
           code[pos + 1] AS code, descr[pos + 1] AS descr, qty[pos + 1] AS qty
    FROM (
        SELECT *, unnest(range(greatest(len(code), len(descr), len(qty)))) AS pos
        FROM doc_arrays WHERE code IS NOT NULL AND descr IS NOT NULL AND qty IS NOT NULL
    )
"""

RECORD_MAPS = f"""
    SELECT row_id, pos, map(['code', 'descr', 'qty'], [code, descr, qty]) AS record FROM ({RECORDS})
"""

SHAPE_AUDIT = """
    SELECT list_name, count(*) AS n_rows, count(*) FILTER (dropped) AS n_dropped,
           coalesce(sum(elements) FILTER (dropped), 0)::BIGINT AS n_lost,
           count(*) FILTER (NOT dropped AND longest = 0) AS n_empty,
           count(*) FILTER (NOT dropped AND list_min(sizes) < longest) AS n_ragged,
           sum(if(dropped, 0, longest))::BIGINT AS n_records,
           sum(if(dropped, 0, 3 * longest - elements))::BIGINT AS n_padded
    FROM (
        SELECT list_name, [len(code), len(descr), len(qty)] AS sizes,
               list_count(sizes) < 3 AS dropped,
               list_sum(sizes) AS elements, list_max(sizes) AS longest
        FROM doc_arrays
    )
    GROUP BY ALL
"""

CODE_TOTALS = rf"""
    SELECT branch_no, code, count(*) AS n_records, count(DISTINCT header_id) AS n_headers,
           count(*) - count(quantity) AS n_bad_qty,
           coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS total_qty
    FROM (
        SELECT *, if(regexp_full_match(qty, '-?[0-9]{{1,9}}(\.[0-9]{{1,3}})?'),
                     try_cast(qty AS DECIMAL(18, 3)), NULL) AS quantity
        FROM ({RECORDS}) JOIN doc_headers USING (header_id) WHERE list_name = 'goods'
    )
    GROUP BY ALL
"""

_KNOWN_LIST_RECORDS = (
    f"SELECT * FROM ({RECORDS}) WHERE list_name IN ('remarks', 'goods', 'fees')"
)

_LIST_AGGREGATES = ", ".join(f"""{name} := coalesce(
        list(struct_pack(code, descr, qty) ORDER BY row_id, pos) FILTER (list_name = '{name}'),
        [])""" for name in ("remarks", "goods", "fees"))

DOCUMENTS = f"""
    SELECT header_id, count(pos) AS n_records,
           to_json(struct_pack(header_id, branch_no, revision, title, {_LIST_AGGREGATES}))
               ::VARCHAR AS document
    FROM doc_headers LEFT JOIN ({_KNOWN_LIST_RECORDS}) USING (header_id)
    GROUP BY header_id, branch_no, revision, title
"""

DOCUMENT_PAGES = f"""
    SELECT header_id, page, n_pages, count(pos) AS n_records,
           to_json(struct_pack(header_id, branch_no, revision, title, page, n_pages, {_LIST_AGGREGATES}))
               ::VARCHAR AS document
    FROM (
        SELECT *, (count(*) OVER header + 99) // 100 AS n_pages,
               (row_number() OVER (header ORDER BY list_name DESC, row_id, pos) + 99) // 100 AS page
        FROM doc_headers LEFT JOIN ({_KNOWN_LIST_RECORDS}) USING (header_id)
        WINDOW header AS (PARTITION BY header_id)
    )
    GROUP BY header_id, branch_no, revision, title, page, n_pages
"""

DOCUMENT_ARRAYS = f"""
    SELECT header_id, list_name,
           coalesce(list(code ORDER BY row_id, pos) FILTER (pos IS NOT NULL), []) AS code,
           coalesce(list(descr ORDER BY row_id, pos) FILTER (pos IS NOT NULL), []) AS descr,
           coalesce(list(qty ORDER BY row_id, pos) FILTER (pos IS NOT NULL), []) AS qty
    FROM (SELECT header_id, unnest(['remarks', 'goods', 'fees']) AS list_name FROM doc_headers)
    LEFT JOIN ({RECORDS}) USING (header_id, list_name)
    GROUP BY header_id, list_name
"""

CUSTOMER_HISTORIES = """
    SELECT c_custkey, coalesce(len(bought), 0) AS n_orders, coalesce(len(seen), 0) AS n_events,
           to_json(struct_pack(c_custkey, c_name, c_mktsegment,
                               orders := coalesce(bought, []), events := coalesce(seen, [])))
               ::VARCHAR AS document
    FROM customer
    LEFT JOIN (
        SELECT o_custkey, list(struct_pack(
                   o_orderkey, o_orderdate := o_orderdate::DATE, o_orderstatus, o_orderpriority
               ) ORDER BY o_orderkey) AS bought
        FROM orders GROUP BY ALL
    ) ON o_custkey = c_custkey
    LEFT JOIN (
        SELECT user_id, list(struct_pack(event_id, event_type, props) ORDER BY
                   ts NULLS FIRST, event_id, event_type NULLS FIRST, props NULLS FIRST) AS seen
        FROM events GROUP BY ALL
    ) ON user_id = c_custkey
"""
