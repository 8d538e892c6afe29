SELECT *, coalesce(score / nullif(sum(score) OVER (PARTITION BY phase), 0), 0) AS share_of_phase,
    coalesce(score / nullif(sum(score) OVER (PARTITION BY channel_name), 0), 0) AS share_of_channel
FROM (
    SELECT channel_name, unnest(['initializer', 'holder', 'closer']) AS phase,
        unnest([sum(coalesce(initializer, 0)), sum(coalesce(holder, 0)), sum(coalesce(closer, 0))]) AS score
    FROM scores JOIN session_sources USING (session_id) GROUP BY channel_name
)
