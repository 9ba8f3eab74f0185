SELECT instance, count(*) AS samples,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) / count(*) AS p_late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM node_samples GROUP BY instance
