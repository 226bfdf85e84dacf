-- uses: stream_order_routing
SELECT * EXCLUDE (route) FROM stream_order_routing WHERE route = 'dlq'
