"""A small labelled table of URLs to learn from.

All hosts are made up, under names reserved for examples.  Blocked ones carry
the words that link farms, gambling, adult, pill, loan, piracy and tracking
sites put in their names; allowed ones look like ordinary sites, with the same
subdomains, languages, page numbers and queries, so that these don't count.
"""

BLOCKED = """
http://casino-royal.example.com/slots/12.html
https://www.online-casino.example.net/en/310
http://blog.win-casino.example.org/fr/44#top
https://m.poker-bets.example.com/de/871/
http://bets-today.example.net/en/15?utm_source=feed
https://www.sports-bet.example.org/es/9.html
http://free-spins.example.com/en/77
https://blog.jackpot-win.example.net/fr/640?page=2&ref=x
http://m.free-slots.example.org/en/23/
https://lottery-wins.example.com/de/508.html
http://www.adult-video.example.net/en/6
https://adult-cams.example.com/fr/391#top
http://blog.xxx-adult.example.org/en/84/
https://m.sexy-cams.example.net/es/702.html
http://porn-tube.example.com/en/18?utm_source=feed
https://www.hot-xxx.example.org/de/255
http://x-rated.example.net/en/930?page=2&ref=x
https://blog.escort-dates.example.com/en/41
http://cheap-meds.example.org/en/67.html
https://www.pills-online.example.com/fr/820/
http://m.buy-pills.example.net/en/35#top
https://cheap-viagra.example.org/de/419
http://blog.diet-pills.example.com/es/58.html
https://pharma-cheap.example.net/en/774?utm_source=feed
http://www.cheap-watches.example.org/en/213
https://replica-bags.example.com/fr/96/
http://spam-links.example.net/en/502
https://www.link-farm.example.org/en/8.html
http://m.seo-spam.example.com/de/647#top
https://blog.backlink-farm.example.net/en/130?page=2&ref=x
http://content-farm.example.com/es/29
https://spam-mail.example.org/en/985/
http://www.ads-server.example.net/en/71
https://ad-tracker.example.com/fr/366.html
http://track-clicks.example.org/en/52?utm_source=feed
https://m.pop-ads.example.com/en/818
http://blog.tracking-ads.example.net/de/14/
https://banner-ads.example.org/es/290#top
http://free-loans.example.com/en/603.html
https://www.payday-loans.example.net/en/47
http://quick-cash.example.org/fr/159/
https://m.crypto-win.example.com/en/732
http://free-warez.example.net/en/88.html
https://blog.crack-keys.example.org/de/421?page=2&ref=x
http://www.torrent-free.example.com/en/5
https://free-downloads.example.net/es/674#top
http://win-prizes.example.org/en/346/
https://www.free-gifts.example.com/en/19.html
http://blog.casino.example.org/en/21
https://m.casinos-best.example.com/de/604/
http://grand-casino.example.net/es/33.html
https://www.adult.example.com/en/752
http://m.adult-shop.example.org/de/90#top
https://blog.young-adult-cams.example.net/fr/117
http://www.bets.example.com/de/68/
https://m.live-bets.example.net/en/439.html
http://betting-tips.example.org/fr/72
https://blog.gambling.example.com/en/581?utm_source=feed
http://poker.example.org/en/24
https://www.porno.example.net/de/316
http://xxx.example.com/es/807/
https://m.pills.example.org/en/49.html
http://blog.cheap-drugs.example.net/en/163
https://drugs-cheap.example.com/fr/28#top
http://m.spam.example.com/en/955
https://www.spammers.example.org/de/37/
http://blog.spam-blog.example.net/es/620
https://ads.example.com/en/11?page=2&ref=x
http://m.adserver-track.example.org/fr/274
https://www.tracker.example.net/en/86.html
http://warez.example.com/de/543
https://blog.viagra.example.org/en/92/
http://free-money.example.net/en/408
http://example.com/casino/bonus-slots
https://shop.example.org/cheap-pills/order
http://media.example.net/porn/xxx-videos
https://news.example.com/sponsored/free-bets
"""

ALLOWED = """
http://library.example.com/en/310.html
https://www.museum.example.net/en/12
http://blog.gardening.example.org/fr/44#top
https://m.weather.example.com/de/871/
http://university.example.net/en/15?utm_source=feed
https://www.railways.example.org/es/9.html
http://recipes.example.com/en/77
https://blog.history.example.net/fr/640?page=2&ref=x
http://m.timetable.example.org/en/23/
https://parliament.example.com/de/508.html
http://www.theatre.example.net/en/6
https://orchestra.example.com/fr/391#top
http://blog.astronomy.example.org/en/84/
https://m.hospital.example.net/es/702.html
http://chemistry.example.com/en/18?utm_source=feed
https://www.school.example.org/de/255
http://mountains.example.net/en/930?page=2&ref=x
https://blog.carpentry.example.com/en/41
http://thesaurus.example.org/en/67.html
https://www.dictionary.example.com/fr/820/
http://m.translation.example.net/en/35#top
https://newspaper.example.org/de/419
http://blog.bicycles.example.com/es/58.html
https://the-station.example.net/en/774?utm_source=feed
http://www.north-shore.example.org/en/213
https://old-town.example.com/fr/96/
http://city-council.example.net/en/502
https://www.river-trust.example.org/en/8.html
http://m.bird-watch.example.com/de/647#top
https://blog.open-data.example.net/en/130?page=2&ref=x
http://book-club.example.com/es/29
https://choir-notes.example.org/en/985/
http://www.athletics.example.net/en/71
https://swimming.example.com/fr/366.html
http://nation.example.org/en/52?utm_source=feed
https://m.ethics.example.com/en/818
http://blog.therapy.example.net/de/14/
https://weaving.example.org/es/290#top
http://anthology.example.com/en/603.html
https://www.earthquake.example.net/en/47
http://fisheries.example.org/fr/159/
https://m.mathematics.example.com/en/732
http://hatchery.example.net/en/88.html
https://blog.stationery.example.org/de/421?page=2&ref=x
http://www.lighthouse.example.com/en/5
https://furniture.example.net/es/674#top
http://theology.example.org/en/346/
https://www.threads.example.com/en/19.html
http://blog.aquarium.example.org/en/21
https://m.botany.example.com/de/604/
http://grand-hotel.example.net/es/33.html
https://www.village.example.com/en/752
http://m.book-shop.example.org/de/90#top
https://blog.young-readers.example.net/fr/117
http://www.betterment.example.com/de/68/
https://m.live-music.example.net/en/439.html
http://gardening-tips.example.org/fr/72
https://blog.knitting.example.com/en/581?utm_source=feed
http://valley.example.org/en/24
https://www.harbour.example.net/de/316
http://geography.example.com/es/807/
https://m.hills.example.org/en/49.html
http://blog.best-walks.example.net/en/163
https://roads-north.example.com/fr/28#top
http://m.space.example.com/en/955
https://www.sparrows.example.org/de/37/
http://blog.travel-blog.example.net/es/620
https://arts.example.com/en/11?page=2&ref=x
http://m.observatory.example.org/fr/274
https://www.teachers.example.net/en/86.html
http://example.com/about/contact
https://shop.example.org/books/order
http://media.example.net/lectures/physics-videos
https://news.example.com/politics/elections
https://www.thistle.example.org/en/3605.html
http://m.heron.example.com/fr/41288
http://ten-others.example.net/en/20417/
https://blog.shelter.example.com/es/9931#top
http://tions.example.org/de/118
https://nonsense.example.net/en/27140
"""
