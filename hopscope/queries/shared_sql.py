"""Column lists and common table expressions shared by the reference SQL queries."""

ENDPOINT_COLUMNS = "src_ip, dst_ip, src_l4_port, dst_l4_port"
FLOW_KEY = f"{ENDPOINT_COLUMNS}, protocol"
SEGMENT_KEY = f"{FLOW_KEY}, tsval, tsecr, payload_length"
HAS_FLOW_KEY = "src_l4_port IS NOT NULL AND dst_l4_port IS NOT NULL"
HAS_SEGMENT_KEY = f"{HAS_FLOW_KEY} AND tsval IS NOT NULL AND tsecr IS NOT NULL AND payload_length IS NOT NULL"
TOTAL_BYTES_AGG = "coalesce(sum(total_length), 0)::BIGINT"
VOLUME_AGGS = f"count(*) AS packet_count, {TOTAL_BYTES_AGG} AS total_bytes"
# Join condition: row b belongs to the reverse flow of row a.
REVERSE_FLOW_CONDITION = "b.src_ip = a.dst_ip AND b.dst_ip = a.src_ip AND b.src_l4_port = a.dst_l4_port AND b.dst_l4_port = a.src_l4_port"

# seen: all packets with a microsecond timestamp and capture point. once: the same, with reloaded packets deduplicated.
ENRICHED_PACKETS_CTE = """
seen AS (
    SELECT k.*, p.port_number, s.name AS switch_name,
           p.id IS NOT NULL AND p.id NOT IN (
               SELECT unnest([port1_id, port2_id]) FROM links WHERE link_type = 'switch-switch'
           ) AS at_edge
    FROM (
        SELECT *, round(timestamp_seconds * 1e6)::BIGINT AS us,
               CASE capture_direction WHEN 'out' THEN src_port_id WHEN 'in' THEN dst_port_id END AS port_id
        FROM packets
    ) k
    LEFT JOIN ports p ON p.id = k.port_id
    LEFT JOIN switches s ON s.id = p.switch_id
),
once AS (SELECT * FROM seen WHERE id IN (SELECT min(id) FROM packets GROUP BY capture_file, packet_number)),
entered AS (SELECT * FROM once WHERE capture_direction = 'in' AND at_edge)"""

# attributed: each dump and capture file, with the capture point parsed from its file name.
FILE_ATTRIBUTION_CTE = """
file_names AS (
    SELECT dump_file AS file_name FROM dump_lines WHERE ends_with(dump_file, '.txt')
    UNION
    SELECT capture_file FROM capture_files WHERE ends_with(capture_file, '.pcap') OR ends_with(capture_file, '.pcapng')
),
tags AS (
    SELECT file_name, split_part(file_name, '-', 1) AS switch_name, try_cast(digits AS INT) AS port_number,
           CASE WHEN contains(file_name, '_in') THEN 'in' ELSE 'out' END AS capture_direction
    FROM (
        SELECT *, replace(split_part(file_name[strpos(file_name, '-') + 1:], '_', 1), 'eth', '') AS digits
        FROM file_names WHERE contains(file_name, '-')
    )
    WHERE regexp_full_match(digits, '[0-9]{1,9}')
),
attributed AS (
    SELECT file_name,
           CASE WHEN t.switch_name IS NULL THEN 'bad_file_name' WHEN p.id IS NULL THEN 'unknown_port' ELSE 'ok' END
               AS status,
           t.switch_name, t.port_number, t.capture_direction,
           CASE t.capture_direction WHEN 'out' THEN p.id END AS src_port_id,
           CASE t.capture_direction WHEN 'in' THEN p.id END AS dst_port_id
    FROM file_names
    LEFT JOIN tags t USING (file_name)
    LEFT JOIN switches s ON s.name = t.switch_name
    LEFT JOIN ports p ON p.switch_id = s.id AND p.port_number = t.port_number
)"""

# usable: dump lines that are valid packet records, tokenized into column t.
USABLE_LINES_CTE = r"""
usable AS (
    SELECT *
    FROM (SELECT *, regexp_extract_all(line, '[^\t-\r\x{85}\p{Z}]+') AS t FROM dump_lines)
    WHERE ends_with(dump_file, '.txt') AND len(t) >= 10 AND list_contains(t, '→')
      AND regexp_full_match(t[1], '[+-]?\d+') AND try_cast(t[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(t[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t[2] AS DOUBLE))
      AND len(list_filter(t, lambda x:
          CASE WHEN regexp_matches(x, '^(Seq|Ack|Win|TSval|TSecr)=')
               THEN try_cast(regexp_extract(x, '^\w+=([+-]?\d+)$', 1) AS BIGINT) IS NULL
               WHEN regexp_matches(x, '^(Len|MSS|WS)=')
               THEN try_cast(regexp_extract(x, '^\w+=([+-]?\d+)$', 1) AS INT) IS NULL END)) = 0
)"""

# parsed: packet fields extracted from the usable lines.
PARSED_LINES_CTE = rf"""{USABLE_LINES_CTE},
parsed AS (
    SELECT dump_file, line_number,
           try_cast(t[1] AS BIGINT) AS packet_number, try_cast(t[2] AS DOUBLE) AS timestamp_seconds,
           t[3] AS src_ip, t[5] AS dst_ip, t[6] AS protocol,
           try_cast(regexp_extract(t[7], '^\d+$') AS INT) AS total_length,
           coalesce(list_filter(t, lambda x: x[1] = '[')[-1], '') AS tcp_flags,
           try_cast(list_filter(t, lambda x: x ^@ 'Seq=')[-1][5:] AS BIGINT) AS seq,
           try_cast(list_filter(t, lambda x: x ^@ 'Ack=')[-1][5:] AS BIGINT) AS ack,
           try_cast(list_filter(t, lambda x: x ^@ 'Win=')[-1][5:] AS BIGINT) AS window_size,
           try_cast(list_filter(t, lambda x: x ^@ 'Len=')[-1][5:] AS INT) AS payload_length,
           try_cast(list_filter(t, lambda x: x ^@ 'MSS=')[-1][5:] AS INT) AS mss,
           list_contains(t, 'SACK_PERM') AS sack_perm,
           try_cast(list_filter(t, lambda x: x ^@ 'TSval=')[-1][7:] AS BIGINT) AS tsval,
           try_cast(list_filter(t, lambda x: x ^@ 'TSecr=')[-1][7:] AS BIGINT) AS tsecr,
           try_cast(list_filter(t, lambda x: x ^@ 'WS=')[-1][4:] AS INT) AS window_scale,
           try_cast(t[arrow - 1] AS INT) AS src_l4_port, try_cast(t[arrow + 1] AS INT) AS dst_l4_port
    FROM (
        SELECT *, list_filter(range(2, len(t)), lambda i:
                      t[i] = '→' AND regexp_full_match(t[i - 1] || t[i + 1], '\d+'))[1] AS arrow
        FROM usable
    )
)"""

# dumped: parsed packet rows from dump files attributed to a known port.
DUMP_PACKETS_CTE = f"""{FILE_ATTRIBUTION_CTE}, {PARSED_LINES_CTE},
dumped AS (
    SELECT parsed.* EXCLUDE (dump_file), dump_file AS capture_file, capture_direction, src_port_id, dst_port_id
    FROM parsed JOIN attributed ON file_name = dump_file AND status = 'ok'
)"""
