SELECT snapshot_id, point_no, date_hour, longitude, latitude FROM {{taxi_points}} WHERE in_box
