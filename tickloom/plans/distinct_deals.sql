-- One row per deal number with its stored columns and number of copies.
SELECT deal_id, any_value(symbol) AS symbol, any_value(board) AS board, any_value(moment) AS moment,
       any_value(price) AS price, any_value(volume) AS volume, any_value(open_pos) AS open_pos,
       any_value(direction) AS direction, count(*) AS copies
FROM ticks GROUP BY deal_id
