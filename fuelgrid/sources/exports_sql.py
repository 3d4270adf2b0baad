"""Reference SQL for the export scans, used to cross-check the DataFrame plans.

Standard SQL over ``export_files`` and ``export_lines`` registered as views,
in the DuckDB dialect.
"""

LIST_VEHICLES_SQL = """
SELECT file_path,
       regexp_replace(regexp_extract(file_path, '([^/\\\\]*)$', 1), '\\.csv$', '') AS vehicle_id,
       n_lines, n_lines <= 1 AS is_empty
FROM export_files
"""

VEHICLE_ID_FROM_PATH_SQL = """
WITH f AS (
  SELECT file_path, vehicle_id AS listed_vehicle_id,
         regexp_replace(regexp_extract(file_path, '([^/\\\\]*)$', 1), '\\.csv$', '')
           AS path_vehicle_id
  FROM export_files)
SELECT file_path, path_vehicle_id, listed_vehicle_id,
       CASE WHEN listed_vehicle_id IS NOT NULL THEN path_vehicle_id = listed_vehicle_id END
         AS agrees
FROM f
"""

HEADER_LAYOUTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) * FROM export_lines),
per_file AS (
  SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header,
         count(*) FILTER (WHERE line_no >= 2) AS n_data_lines
  FROM lines GROUP BY file_path)
SELECT header, len(string_split(header, ','))::INT AS n_columns,
       list_contains(string_split(header, ','), 'TRACKS.MUNIC.GPS_SPEED (km/h)') AS has_gps,
       list_contains(string_split(header, ','), 'TRACKS.MUNIC.MDI_OBD_SPEED (km/h)') AS has_obd,
       list_contains(string_split(header, ','), 'TRACKS.MUNIC.MDI_OBD_FUEL (ml)') AS has_fuel,
       count(*)::BIGINT AS n_files, sum(n_data_lines)::BIGINT AS n_data_lines
FROM per_file WHERE header IS NOT NULL GROUP BY header
"""


def _signal_sql(cell: str) -> tuple[str, str]:
    """SQL for one trimmed signal cell: (its value as a double, whether it is malformed)."""
    missing = (f"({cell} IS NULL OR {cell} = '' "
               f"OR lower({cell}) IN ('na', 'nan', 'null', 'inf', '-inf'))")
    decimal = (f"regexp_full_match({cell}, "
               r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')")
    value = f"CASE WHEN NOT {missing} AND {decimal} THEN CAST({cell} AS DOUBLE) END"
    bad = f"coalesce(NOT {missing} AND NOT {decimal}, false)"
    return value, bad


_GPS, _GPS_BAD = _signal_sql("gps_cell")
_OBD, _OBD_BAD = _signal_sql("obd_cell")
_FUEL, _FUEL_BAD = _signal_sql("fuel_cell")

# Every data line parsed by its own file's header: the typed telemetry plus
# the three checks that send a line to quarantine.
PARSED_LINES_CTE = rf"""
lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM export_lines),
headers AS (
  SELECT file_path, string_split(line, ',') AS names FROM lines WHERE line_no = 1),
cells AS (
  SELECT l.file_path, l.line_no, l.line,
         regexp_replace(regexp_extract(l.file_path, '([^/\\]*)$', 1), '\.csv$', '')
           AS vehicle_id,
         len(string_split(l.line, ',')) <> len(h.names) AS count_mismatch,
         string_split(l.line, ',')[list_position(h.names, 'time')] AS time_cell,
         trim(string_split(l.line, ',')[list_position(h.names, 'TRACKS.MUNIC.GPS_SPEED (km/h)')])
           AS gps_cell,
         trim(string_split(l.line, ',')[list_position(h.names, 'TRACKS.MUNIC.MDI_OBD_SPEED (km/h)')])
           AS obd_cell,
         trim(string_split(l.line, ',')[list_position(h.names, 'TRACKS.MUNIC.MDI_OBD_FUEL (ml)')])
           AS fuel_cell,
         list_contains(h.names, 'TRACKS.MUNIC.GPS_SPEED (km/h)') AS has_gps,
         list_contains(h.names, 'TRACKS.MUNIC.MDI_OBD_SPEED (km/h)') AS has_obd,
         list_contains(h.names, 'TRACKS.MUNIC.MDI_OBD_FUEL (ml)') AS has_fuel
  FROM lines l JOIN headers h USING (file_path)
  WHERE l.line_no >= 2),
parsed AS (
  SELECT file_path, line_no, line, vehicle_id, has_gps, has_obd, has_fuel, count_mismatch,
         date_trunc('second', coalesce(
           try_strptime(time_cell, '%Y-%m-%d %H:%M:%S.%g'),
           try_strptime(time_cell, '%Y-%m-%d %H:%M:%S'))) AS ts,
         CASE WHEN NOT count_mismatch THEN {_GPS} END AS gps_speed,
         CASE WHEN NOT count_mismatch THEN {_OBD} END AS obd_speed,
         CASE WHEN NOT count_mismatch THEN {_FUEL} END AS fuel_consumed,
         ({_GPS_BAD}) OR ({_OBD_BAD}) OR ({_FUEL_BAD}) AS bad_signal
  FROM cells)
"""

READ_TELEMETRY_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_path, line_no, vehicle_id, ts, gps_speed, obd_speed, fuel_consumed,
       has_gps, has_obd, has_fuel, count_mismatch OR bad_signal AS bad_value
FROM parsed
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_path, line_no,
       CASE WHEN count_mismatch THEN 'cell_count'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'bad_value' END AS reason,
       line
FROM parsed
WHERE count_mismatch OR ts IS NULL OR bad_signal
"""

DROP_INVALID_TIME_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT vehicle_id, count(*) AS n_rows, count(ts) AS n_valid_time,
       count(ts) = 0 AS no_valid_time
FROM parsed GROUP BY vehicle_id
"""

# Header presence per vehicle, over the header of every file it has.
_VEHICLE_FLAGS_CTE = r"""
vehicle_flags AS (
  SELECT regexp_replace(regexp_extract(file_path, '([^/\\]*)$', 1), '\.csv$', '')
           AS vehicle_id,
         bool_or(list_contains(names, 'TRACKS.MUNIC.GPS_SPEED (km/h)')) AS has_gps,
         bool_or(list_contains(names, 'TRACKS.MUNIC.MDI_OBD_SPEED (km/h)')) AS has_obd,
         bool_or(list_contains(names, 'TRACKS.MUNIC.MDI_OBD_FUEL (ml)')) AS has_fuel
  FROM headers GROUP BY 1)
"""

SELECT_SIGNALS_SQL = f"""
WITH {PARSED_LINES_CTE}, {_VEHICLE_FLAGS_CTE},
readings AS (
  SELECT vehicle_id, s.signal, s.value, ts
  FROM parsed,
       (VALUES ('gps_speed'), ('obd_speed'), ('fuel_consumed')) AS s0(signal),
       LATERAL (SELECT s0.signal AS signal,
                       CASE s0.signal WHEN 'gps_speed' THEN gps_speed
                                      WHEN 'obd_speed' THEN obd_speed
                                      ELSE fuel_consumed END AS value) AS s
  WHERE ts IS NOT NULL),
-- Vehicles come from the timed rows that carry at least one signal.
seen AS (
  SELECT * FROM vehicle_flags
  WHERE vehicle_id IN (SELECT vehicle_id FROM parsed WHERE ts IS NOT NULL AND
                       coalesce(gps_speed, obd_speed, fuel_consumed) IS NOT NULL)),
present AS (
  SELECT vehicle_id, 'gps_speed' AS signal FROM seen WHERE has_gps
  UNION ALL SELECT vehicle_id, 'obd_speed' FROM seen WHERE has_obd
  UNION ALL SELECT vehicle_id, 'fuel_consumed' FROM seen WHERE has_fuel)
SELECT p.vehicle_id, p.signal, count(r.value) AS n_readings,
       min(r.ts) FILTER (WHERE r.value IS NOT NULL) AS first_ts,
       max(r.ts) FILTER (WHERE r.value IS NOT NULL) AS last_ts
FROM present p LEFT JOIN readings r USING (vehicle_id, signal)
GROUP BY p.vehicle_id, p.signal
"""

REQUIRE_SIGNALS_SQL = f"""
WITH {PARSED_LINES_CTE}, {_VEHICLE_FLAGS_CTE}
SELECT f.vehicle_id, f.has_gps, f.has_obd, f.has_fuel,
       f.has_fuel AND (f.has_gps OR f.has_obd) AS eligible
FROM vehicle_flags f
WHERE f.vehicle_id IN (SELECT vehicle_id FROM parsed)
"""

# Bucket means at the default 30 s period, of vehicles that are eligible
# and have no malformed line.
_BUCKET_MEANS_CTE = """
clean_vehicles AS (
  SELECT f.vehicle_id FROM vehicle_flags f
  WHERE f.has_fuel AND (f.has_gps OR f.has_obd)
    AND f.vehicle_id IN (SELECT vehicle_id FROM parsed)
    AND f.vehicle_id NOT IN (SELECT vehicle_id FROM parsed
                             WHERE count_mismatch OR bad_signal)),
means AS (
  SELECT vehicle_id, floor(epoch(ts) / 30)::BIGINT AS bucket,
         avg(gps_speed) AS gps_speed, avg(obd_speed) AS obd_speed,
         avg(fuel_consumed) AS fuel_consumed
  FROM parsed
  WHERE ts IS NOT NULL AND vehicle_id IN (SELECT vehicle_id FROM clean_vehicles)
  GROUP BY 1, 2
  HAVING count(gps_speed) + count(obd_speed) + count(fuel_consumed) > 0)
"""

RESAMPLE_MEAN_SQL = f"""
WITH {PARSED_LINES_CTE}, {_VEHICLE_FLAGS_CTE}, {_BUCKET_MEANS_CTE}
SELECT vehicle_id, bucket, gps_speed, obd_speed, fuel_consumed FROM means
"""

# The grid of a vehicle: the union of each signal's first-to-last bucket
# span, merged into disjoint islands; a bucket's position counts the grid
# buckets of the islands before its own plus its offset in its island.
_GRID_CTE = """
spans AS (
  SELECT vehicle_id, min(bucket) AS lo, max(bucket) AS hi FROM means
  WHERE gps_speed IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT vehicle_id, min(bucket), max(bucket) FROM means
  WHERE obd_speed IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT vehicle_id, min(bucket), max(bucket) FROM means
  WHERE fuel_consumed IS NOT NULL GROUP BY 1),
ordered AS (
  SELECT *, max(hi) OVER (PARTITION BY vehicle_id ORDER BY lo, hi
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hi
  FROM spans),
islands AS (
  SELECT *, sum(CASE WHEN prev_hi IS NULL OR lo > prev_hi + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS island
  FROM ordered),
merged AS (
  SELECT vehicle_id, island, min(lo) AS lo, max(hi) AS hi FROM islands GROUP BY 1, 2),
offsets AS (
  SELECT *, coalesce(sum(hi - lo + 1) OVER (PARTITION BY vehicle_id ORDER BY lo
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM merged),
grid_rows AS (
  SELECT m.vehicle_id, m.bucket, (o.before + m.bucket - o.lo)::BIGINT AS pos,
         m.gps_speed, m.obd_speed, m.fuel_consumed
  FROM means m JOIN offsets o
    ON m.vehicle_id = o.vehicle_id AND m.bucket BETWEEN o.lo AND o.hi)
"""

DENSIFY_BUCKETS_SQL = f"""
WITH {PARSED_LINES_CTE}, {_VEHICLE_FLAGS_CTE}, {_BUCKET_MEANS_CTE}, {_GRID_CTE}
SELECT vehicle_id, bucket, pos, gps_speed, obd_speed, fuel_consumed FROM grid_rows
"""

ALIGN_SIGNALS_SQL = f"""
WITH {PARSED_LINES_CTE}, {_VEHICLE_FLAGS_CTE}, {_BUCKET_MEANS_CTE}, {_GRID_CTE}
SELECT vehicle_id, bucket, pos, gps_speed, obd_speed, fuel_consumed,
       coalesce(gps_speed, obd_speed) AS speed
FROM grid_rows
"""
