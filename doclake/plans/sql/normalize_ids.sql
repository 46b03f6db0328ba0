SELECT line_id, id_kind, _id FROM keyed WHERE db_name IS NOT NULL
