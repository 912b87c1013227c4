WITH counted AS (
    SELECT id, snapshot_date, slug, name, team_size, latest_funding_stage,
           to_json([slug, name, team_size::VARCHAR, latest_funding_stage])::VARCHAR AS state
    FROM company_snapshots
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY row_id DESC) = 1
), starts AS (
    SELECT *, row_number() OVER by_date AS place, count(*) OVER (PARTITION BY id) AS n_dates
    FROM counted
    WINDOW by_date AS (PARTITION BY id ORDER BY snapshot_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER by_date
)
SELECT
    id, (row_number() OVER in_turn)::INT AS version, snapshot_date AS valid_from,
    lead(snapshot_date) OVER in_turn AS valid_to, slug, name, team_size, latest_funding_stage,
    coalesce(lead(place) OVER in_turn, n_dates + 1) - place AS n_snapshots
FROM starts
WINDOW in_turn AS (PARTITION BY id ORDER BY snapshot_date)
