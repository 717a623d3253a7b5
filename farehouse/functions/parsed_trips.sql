-- Hand-off trips with their text fields parsed: clock times, payment code, minutes and ride seconds.
WITH pieces AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(trim(time_pu, ' '), '[0-9]{1,2}(:[0-9]{1,2}){1,2}')
            THEN string_split(trim(time_pu, ' ') || ':0', ':')::INTEGER[] END AS pu,
        CASE WHEN regexp_full_match(trim(time_do, ' '), '[0-9]{1,2}(:[0-9]{1,2}){1,2}')
            THEN string_split(trim(time_do, ' ') || ':0', ':')::INTEGER[] END AS dr,
        CASE WHEN NOT contains(durata_viaggio_minuti, '_')
            THEN TRY_CAST(replace(durata_viaggio_minuti, ',', '.') AS DOUBLE) END AS stated_minutes
    FROM ready_trips
),
clocks AS (
    SELECT
        * EXCLUDE (pu, dr, stated_minutes),
        CASE WHEN pu[1] <= 23 AND pu[2] <= 59 AND pu[3] <= 59 THEN pu[1] * 3600 + pu[2] * 60 + pu[3] END AS pu_clock,
        CASE WHEN dr[1] <= 23 AND dr[2] <= 59 AND dr[3] <= 59 THEN dr[1] * 3600 + dr[2] * 60 + dr[3] END AS do_clock,
        CASE WHEN isfinite(stated_minutes) THEN stated_minutes END AS signed_minutes
    FROM pieces
)
SELECT
    *,
    date_trunc('month', trip_date)::DATE AS trip_month,
    pu_clock // 3600 AS ora_pu,
    pu_clock // 60 % 60 AS minuto_pu,
    coalesce(['Notte', 'Mattina', 'Pomeriggio', 'Sera'][pu_clock // 21600 + 1], 'Sconosciuta') AS fascia_pu,
    do_clock // 3600 AS ora_do,
    do_clock // 60 % 60 AS minuto_do,
    coalesce(['Notte', 'Mattina', 'Pomeriggio', 'Sera'][do_clock // 21600 + 1], 'Sconosciuta') AS fascia_do,
    trip_date::TIMESTAMP + to_seconds(pu_clock) AS pickup_at,
    durata_viaggio_secondi + CASE WHEN durata_viaggio_secondi < 0 THEN 86400 ELSE 0 END AS ride_seconds,
    abs(signed_minutes) AS abs_minutes,
    CASE WHEN regexp_full_match(trim(payment_type, ' '), '[+-]?[0-9]{1,9}(\.0)?')
        THEN payment_type::DOUBLE::INTEGER END AS payment_code
FROM clocks
