-- Rooms grouped by the doors between them, whatever their direction.
WITH RECURSIVE place AS (
  SELECT *, row_number() OVER (ORDER BY building_id, floor_id, room_id) AS id FROM (SELECT DISTINCT building_id, floor_id, room_id FROM rooms)
), door AS (
  SELECT building_id, floor_id, room_id, unnest(openings) AS o FROM rooms
), link AS (
  SELECT a.id AS a, b.id AS b
  FROM door d JOIN place a USING (building_id, floor_id, room_id)
  JOIN place b ON b.building_id = d.o.to_building_id AND b.floor_id = d.o.to_floor_id AND b.room_id = d.o.to_room_id
  WHERE d.o.kind = 'door'
), either AS (
  SELECT a, b FROM link UNION SELECT b, a FROM link
), reach AS (
  SELECT id AS a, id AS b FROM place
  UNION
  SELECT reach.a, either.b FROM reach JOIN either ON either.a = reach.b
), grouped AS (
  SELECT a AS id, min(b) AS grp, count(*) AS n_rooms, min(room_id) AS group_id FROM reach JOIN place ON place.id = reach.b GROUP BY a
)
SELECT building_id, floor_id, room_id, group_id, n_rooms, n_groups
FROM place JOIN grouped USING (id)
JOIN (SELECT building_id, count(DISTINCT grp) AS n_groups FROM place JOIN grouped USING (id) GROUP BY ALL) USING (building_id)
