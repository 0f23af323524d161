SELECT *, end_offset IS NOT NULL AND offsets_missing = 0 AS complete
FROM (
    SELECT feed, sweep_id, pages, pages_failed, end_offset,
        len([due FOR due IN generate_series(0, reach, 50) IF NOT list_contains(filled, due)])
            AS offsets_missing,
        pages_past_end
    FROM (
        SELECT feed, sweep_id, end_offset, count(*) AS pages,
            count(*) FILTER (NOT good) AS pages_failed,
            count(*) FILTER (past_end) AS pages_past_end,
            coalesce(end_offset, max(page_offset)) AS reach,
            coalesce(list(page_offset) FILTER (good), []) AS filled
        FROM opened_pages
        GROUP BY feed, sweep_id, end_offset
    )
)
