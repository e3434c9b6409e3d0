-- For each node in links(a, b), which has every link both ways, the least node connected to it.
WITH RECURSIVE reach(node, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, root FROM reach JOIN links ON a = node WHERE root < b
)
SELECT node, min(root) AS component FROM reach GROUP BY node
