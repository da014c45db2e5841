WITH RECURSIVE holdings AS (
    SELECT DISTINCT source_system, project.id AS project_id FROM gcp_line_items WHERE project.id <> ''
), links AS (
    SELECT mine.source_system AS account, theirs.source_system AS neighbour, project_id
    FROM holdings AS mine JOIN holdings AS theirs USING (project_id)
    WHERE mine.source_system <> theirs.source_system
), reachable AS (
    SELECT DISTINCT source_system, source_system AS member FROM gcp_line_items
    UNION
    SELECT source_system, neighbour FROM reachable JOIN links ON account = member
)
SELECT source_system, min(member) AS family, count(*) AS family_size,
       (SELECT count(DISTINCT project_id) FROM links WHERE account = source_system) AS shared_projects
FROM reachable
GROUP BY source_system
