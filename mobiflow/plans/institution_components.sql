-- institution_components: smallest institution reachable from each institution over exchanges in either direction (DuckDB SQL).
WITH RECURSIVE pairs AS (
  SELECT DISTINCT home_institution AS a, host_institution AS b FROM typed
  WHERE home_institution <> '' AND host_institution <> '' AND home_institution <> host_institution),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
nodes AS (
  SELECT home_institution AS node FROM typed WHERE home_institution <> ''
  UNION SELECT host_institution FROM typed WHERE host_institution <> ''),
walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, e.b FROM walk w JOIN edges e ON w.reach = e.a)
SELECT node AS institution, min(reach) AS component FROM walk GROUP BY node
