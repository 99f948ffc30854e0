-- Door and window rules for every opening of every room.
WITH o AS (
  SELECT building_id, floor_id, room_id, min_height, max_height, unnest(openings) AS o,
         CASE WHEN length >= width THEN length WHEN width > length THEN width END AS side
  FROM rooms
), t AS (
  SELECT DISTINCT building_id, floor_id, room_id, min_height, max_height, CASE WHEN length >= width THEN length WHEN width > length THEN width END AS side FROM rooms
), j AS (
  SELECT o.*, t.room_id AS b_room, t.min_height AS b_min, t.max_height AS b_max, t.side AS b_side
  FROM o LEFT JOIN t ON o.o.kind = 'door' AND t.building_id = o.o.to_building_id
    AND t.floor_id = o.o.to_floor_id AND t.room_id = o.o.to_room_id
), f AS (
  SELECT j.*,
    [CASE WHEN o.kind = 'door' AND b_room IS NOT NULL AND min_height <> b_min AND max_height <> b_max THEN 'height_mismatch' END,
     CASE WHEN o.kind = 'door' AND o.height > 3 THEN 'door_too_high' END,
     CASE WHEN o.kind = 'door' AND (o.width > side + 10
                                    OR (b_room IS NOT NULL AND o.width > b_side + 10)) THEN 'door_too_wide' END,
     CASE WHEN o.kind = 'door' AND o.to_floor_id <> floor_id THEN 'cross_floor' END,
     CASE WHEN o.kind = 'door' AND o.to_building_id <> building_id THEN 'cross_building' END,
     CASE WHEN o.kind = 'door' AND b_room IS NULL THEN 'unknown_room' END,
     CASE WHEN o.kind = 'window' AND o.height > 3 THEN 'window_too_high' END,
     CASE WHEN o.kind = 'window' AND o.width > side + 10 THEN 'window_too_wide' END] AS v
  FROM j
)
SELECT building_id, floor_id, room_id, o.kind AS kind, o.opening_id AS opening_id, o.to_room_id AS to_room_id,
       list_sort(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) AS violations,
       len(list_filter(v, lambda x: x IS NOT NULL)) = 0 AS accepted
FROM f
