-- The distinct beginnings of a table "chats", which has a conv_id and a list of turns in each row.
WITH members AS (
    SELECT conv_id, depth, turns[:depth] AS node, len(turns) = depth AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM chats)
),
nodes AS (
    SELECT
        node, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (ends_here) AS ending
    FROM members GROUP BY node, depth
),
children AS (
    SELECT node[:depth - 1] AS parent, count(*) AS n_children
    FROM nodes WHERE depth > 0 GROUP BY parent
),
counted AS (
    SELECT nodes.*, coalesce(n_children, 0) AS n_children
    FROM nodes LEFT JOIN children ON node = parent
),
subtrees AS (
    SELECT
        node[:above] AS top, count(*) FILTER (n_children = 0) AS n_leaves,
        coalesce(sum((n_convs - 1) * length(node[depth].text)), 0)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM counted)
    GROUP BY top
)
SELECT
    own.conv_id, own.depth, parent.conv_id AS parent_conv_id, own.n_convs, own.n_children,
    n_leaves, saved_tokens, sha256(coalesce(own.ending, '')) AS ends_sha256
FROM counted own
JOIN subtrees ON top = own.node
LEFT JOIN nodes parent ON parent.depth = own.depth - 1 AND parent.node = own.node[:own.depth - 1]
