-- uses: stream_order_routing
SELECT * EXCLUDE (route, reject_reasons) FROM stream_order_routing WHERE route = 'silver'
