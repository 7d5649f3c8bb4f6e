FROM {{stream_all_feeds}}
