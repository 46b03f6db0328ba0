SELECT line_id, _id FROM keyed WHERE collection = 'users'
