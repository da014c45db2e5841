-- Each AWS line item once.
SELECT DISTINCT ON (line_item_id) * FROM aws_line_items
