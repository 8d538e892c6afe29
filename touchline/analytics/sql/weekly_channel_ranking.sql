WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS monday, channel_name, sum(ihc_revenue) AS total,
        coalesce(total / nullif(sum(total) OVER (PARTITION BY monday), 0), 0) AS share,
        (row_number() OVER (PARTITION BY monday ORDER BY round(total, 6) DESC, channel_name))::INT AS rank
    FROM scored_sessions WHERE day IS NOT NULL AND ihc_revenue IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(this.monday, '%Y-%m-%d') AS week_start, this.channel_name, this.total AS ihc_revenue, this.share,
    this.rank, earlier.rank AS previous_rank, earlier.total AS previous_revenue
FROM weekly AS this LEFT JOIN weekly AS earlier
    ON this.channel_name = earlier.channel_name AND this.monday - 7 = earlier.monday
