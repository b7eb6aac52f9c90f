-- Ancestors of each geographic member by following parent links.
WITH RECURSIVE walk(member_id, ancestor_dguid, depth, visited, known) AS (
    SELECT g.member_id, g.parent_dguid, 1, [g.DGUID],
        EXISTS (SELECT 1 FROM geographies h WHERE h.DGUID = g.parent_dguid)
    FROM geographies g
    WHERE g.parent_dguid IS NOT NULL AND g.parent_dguid <> g.DGUID
    UNION ALL
    SELECT w.member_id, h.parent_dguid, w.depth + 1, list_append(w.visited, w.ancestor_dguid),
        EXISTS (SELECT 1 FROM geographies k WHERE k.DGUID = h.parent_dguid)
    FROM walk w
    JOIN geographies h ON h.DGUID = w.ancestor_dguid
    WHERE w.known
      AND h.parent_dguid IS NOT NULL
      AND NOT list_contains(list_append(w.visited, w.ancestor_dguid), h.parent_dguid)
)
SELECT member_id, ancestor_dguid, CAST(depth AS INTEGER) AS depth, known
FROM walk
