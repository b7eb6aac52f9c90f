-- Root, depth and root-to-member path of every producer-class and type member.
WITH RECURSIVE walk(dimension, member_id, reached, parent_id, depth, path, visited, moves) AS (
    SELECT m.dimension, m.member_id, m.member_id, m.parent_member_id, 0, [m.member_name], [m.member_id],
        m.parent_member_id IS NOT NULL AND m.parent_member_id <> m.member_id
        AND EXISTS (SELECT 1 FROM cube_members p
                    WHERE p.dimension = m.dimension AND p.member_id = m.parent_member_id)
    FROM cube_members m
    UNION ALL
    SELECT w.dimension, w.member_id, p.member_id, p.parent_member_id, w.depth + 1,
        list_prepend(p.member_name, w.path), list_append(w.visited, p.member_id),
        p.parent_member_id IS NOT NULL
        AND NOT list_contains(list_append(w.visited, p.member_id), p.parent_member_id)
        AND EXISTS (SELECT 1 FROM cube_members q
                    WHERE q.dimension = w.dimension AND q.member_id = p.parent_member_id)
    FROM walk w
    JOIN cube_members p ON p.dimension = w.dimension AND p.member_id = w.parent_id
    WHERE w.moves
)
SELECT dimension, CAST(member_id AS INTEGER) AS member_id, CAST(reached AS INTEGER) AS root_member_id,
    CAST(depth AS INTEGER) AS depth, path
FROM walk
WHERE NOT moves
