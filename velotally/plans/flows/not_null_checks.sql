-- uses: flow_change
SELECT
    column_name,
    n_rows,
    n_rows - n_filled AS failures,
    column_name IN ('site_id', 'latest_flow') AS is_required,
    NOT is_required OR failures = 0 AS passed
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM flow_change)
    ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled
)
