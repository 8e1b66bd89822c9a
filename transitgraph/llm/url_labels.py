"""A small seed dataset of labelled URLs, for training the URL filter when the user supplies no labels.

Every URL is handwritten and uses a reserved domain. Blocked examples cover gambling, adult content, pharma spam, fraud,
piracy, advertising and link spam, identifiable by host, path or both. Benign examples include hard negatives, as well
as made-up names so that the model does not learn to block unfamiliar URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNWANTED_HOSTS = """
    www.lucky-casino.example.com/en/412 royalcasino24.test/ casino-bonus.example.org/de/88 grandcasino.example/page/3
    poker-stars-online.example/fr/17 www.pokerbonus.example.net/ best-bets.example.org/es/5120 sportsbetting.test/today
    bet-and-win.example.com/7 megabets.example/en/ live-roulette.example.net/en/31 roulettewin.test/about
    roulette-royale.example.org/ free-slots.example.com/fr/904 slotsjackpot.example/ jackpot-city.example.org/de/12
    blackjack-bets.test/news/4 win-lottery.example.net/es/77 gambling-bonus.example/index.html
    spinpalace-casino.test/lobby www.goldenslots.example.org/en/3 topbetting-odds.example.com/ pokerroom.example/fr/260
    jackpotjoy.example.net/de/5 gambling-guru.test/bonus instant-lottery.example.com/jackpot blackjack21.example/es/70
    xxx-videos.example.com/en/66 www.freeporn.example.org/ porn-tube.test/page/2 hotporn.example/de/310
    adult-cams.example.net/fr/5 sexcams.example/ live-sex-chat.test/en/90 xxxadult.example.org/es/48
    escort-girls.example.com/city/9 vip-escorts.test/contact nude-girls.example/gallery/21 sexy-nudes.example.net/
    www.pornland.example.com/es/802 xxxtube.test/new milf-porn.example/ hot-sex-dating.example.org/de/16
    escortservice.example.net/en/4 nudecams.example.com/ hardcore-xxx.example/fr/333 sexyhookup.test/join
    cheap-pills.example.org/en/230 buy-viagra.example.com/ viagra-cialis.test/fr/14 cialis-cheap.example/es/3
    diet-pills-online.example.net/de/61 cheapmeds.example/shop pills4you.test/ pharma-cheap.example.com/faq
    genericviagra.example.net/ order-cialis.test/en/28 bluepills.example.com/de/9 rx-meds-cheap.example.org/es/150
    paydaynow.example.com/ replicabags.example.org/en/6 prize-winner.test/claim quickcash.example.net/es/81
    payday-loans.example.org/en/8 fastcash-payday.test/apply get-rich-quick.example/ easy-cash-loans.example.net/fr/52
    replica-watches.example.com/de/700 cheap-replica.test/bags win-free-prize.example/ claim-prize.example.org/es/19
    free-warez.example.net/en/45 crack-keygen.test/ warez-torrent.example/list/6 keygen-serials.example.com/a
    ads.banner-click.example.org/en/1 adserver.example.net/de/204 ads-tracker.test/ popup-ads.example.com/fr/73
    click-tracker.example/r/55 track.adclick.test/0 banner-ads.example/es/820 clickbait-offers.example.org/
    warezbay.example.org/fr/40 crackedapps.example/ torrent-keygen.test/de/2 clickads.example.com/en/515
    adserve-banners.test/ tracker.ads.example.org/p/1 backlinkpro.example/es/24 spambot.example.net/en/10
    seo-backlinks.example.com/en/37 link-farm.example.net/ buy-backlinks.test/prices spam-links.example.org/de/9
    seo-spam.example/fr/641 content-farm-seo.test/post/12 bulk-spam-mailer.example.com/ buy-followers.example/en/2
"""
UNWANTED_PATHS = """
    www.oakparish.example.org/wp-content/online-casino-bonus.html kellerbau.test/blog/best-casino-free-spins
    marlowe.example/tmp/poker-bonus-no-deposit vionet.example.com/en/roulette/live-casino
    hallam.example.net/slots/jackpot-free-spins ostrava-choir.test/sports-betting/bets-bonus
    www.tindale.example/play/roulette-blackjack-poker ferro.example.org/fr/casino-en-ligne
    corvina.example.com/videos/xxx/free-porn lindqvist.test/porn/amateur-sex-videos
    www.brennan.example.net/uploads/nude-girls-xxx pixhost.example/adult/sex-cams/live
    almeida.example.org/es/porno-xxx-gratis quayside.test/escorts/sexy-girls members.weblo.example.com/porn/
    www.stmarys.example/old/buy-viagra-online.html dunmore.example.net/cheap-cialis-no-prescription
    faculty.norvik.test/~guest/generic-viagra-pills okada.example.org/de/viagra-cialis-kaufen
    rivermill.example.com/p/diet-pills-cheap tessier.example/payday-loans-no-credit-check
    www.galway-rowing.test/cache/replica-watches-cheap novara.example.net/claim-your-free-prize
    filebin.example.org/download/crack-keygen-serial dropzone.example/warez/full-crack-torrent
    static.merlo.test/ads/banner/click cdn.vantor.example.com/adserver/popup-ads
    guestbook.arden.example/buy-cheap-backlinks-seo www.pell.example.net/get-rich-quick-easy-cash
    vegas-slots.example/casino/free-spins porn-cams.example.com/xxx/live rx-pills.test/viagra/buy-cheap
"""
HARD_NEGATIVES = """
    www.essex-council.example.org/en/41 sussex-history.test/archive/1820 middlesex.example/libraries
    sextant-sailing.example.com/courses unisex-barber.example.net/ health.example.org/topics/sex-education
    alphabet-school.example/en/26 diabetes-care.example.com/diet/breakfast tibet-travel.test/de/310
    better-gardens.example.net/fr/7 elizabeth-college.example/ beta.mapworks.example.org/docs
    caterpillars.example/species/12 pillow-makers.test/about seven-pillars.example.com/books/4 oil-spills.example.org/
    pharmacology.example.net/lectures/3 winter-sports.example/es/88 darwin-museum.test/ twin-lakes.example.com/trails
    roads-authority.example.org/en/503 threads-and-needles.example/patterns downloads.toolkit.test/releases/2
    track-and-field.example.net/results/64 soundtrack-reviews.example/de/19 railtrack-history.test/lines
    farmers-market.example.com/fr/35 dairy-farming.example.org/calves seoul-guide.example/en/240
    adult-education.test/courses/spanish cambridge-camping.example.net/ webcam.harbour.example/weather
    nutcracker-ballet.example.org/tickets free-software.example/licences freedom-of-speech.test/essays/5
    cassini-mission.example.com/images/71 cassino-abbey.example/history pokemon-wiki.example.net/en/150
    library.example.com/loans/renew clinic.example/appointments/time-slots specialist-doctors.test/es/6
    database-docs.example.org/replication/setup literature-prize.example/winners/1998 niagara-falls.test/visit
"""
BENIGN_URLS = """
    www.daily-herald.example.com/en/5512 news.example.org/world/2021/elections the-morning-post.test/opinion/41
    city-library.example/catalogue/search state-university.example.net/admissions physics.example.edu.test/notes/optics
    open-encyclopedia.example.org/wiki/Photosynthesis museum-of-art.example/fr/830 national-archives.test/records/77
    weather-service.example.com/de/24 kitchen-stories.example/recipes/lentil-soup garden-diary.example.net/es/906
    travel-notes.test/italy/rome-in-three-days mountain-huts.example.org/en/318 railway-timetable.example/stations/12
    docs.compiler.example.com/reference/types forum.woodwork.test/thread/2290 blog.example.net/2019/05/moving-house
    poetry-journal.example/issues/14 northern-theatre.example.org/programme science-today.test/articles/black-holes
    mathematics-tutor.example.com/algebra/3 engineering-handbook.example/beams mother-and-child.example.net/en/62
    stadtwerke.example.com/de/strom zeitung-am-see.test/politik/4471 schulverein.example.org/termine
    bibliotheque.example/fr/horaires journal-du-matin.example.net/culture/308 ecole-de-musique.test/inscription
    ayuntamiento.example.org/es/noticias diario-del-sur.example/deportes/95 cocina-casera.example.com/recetas/8
    online-dictionary.test/en/serendipity shop.bicycles.example/buy/helmets live.orchestra.example.net/concerts
    videos.lectures.example.org/chemistry/2 girls-football.example/fixtures best-hikes.test/alps chess-club.example/play
    bank.example.com/accounts/savings royal-observatory.example.net/ grand-hotel.example/rooms support.test/faq
    www.oakparish.example.org/services kellerbau.test/blog/dachsanierung marlowe.example/ vionet.example.com/en/77
    hallam.example.net/contact corvina.example.com/videos/regatta filebin.example.org/download/minutes.pdf
    www.county-court.example.com/en/205 fire-brigade.example.org/de/17 birdwatchers.example.net/fr/640 volunteers.test/
    jazz-festival.example/es/33 www.bakery-muller.example.com/ astronomy-club.example.org/en/9021 beekeeping.test/hives
    parliament.example.net/bills/2020 statistics-office.example/de/55 film-institute.example.com/fr/102 zoo.example/
    www.harbour-ferries.example.org/es/4 language-exchange.test/en/780 pottery-studio.example.net/ yoga.example/classes
    blog.data-analysis.example.com/post/61 mail-archive.example.org/list/2004 handbook.kernel.test/drivers/usb
    www.nursing-school.example/fr/29 geology-survey.example.net/maps/11 philosophy-review.test/es/356 opera.example.org/
    m.evening-gazette.example.com/sport/7714 technology-weekly.example/en/48 economics.example.net/papers/0
    www.forest-trust.example.org/de/912 animal-shelter.test/adopt architects.example.com/projects/bridge
    knitting-circle.example/en/5 youth-hostel.example.net/fr/87 legal-aid.example.org/es/130 radio.test/schedule
    wanderverein.example/touren/6 www.apfelhof.example.com/de/71 rathaus.example.net/aktuelles feuerwehr.test/de/260
    boulangerie.example.org/fr/15 www.mairie.example/demarches randonnee.example.com/fr/442 librairie.test/romans
    universidad.example.net/es/680 www.panaderia.example/ futbol-base.example.org/es/21 museo.test/exposiciones
    tarnwick.example.org/en/1170 www.belisande.example.com/de/38 blog.ostrel.example.org/es/5 hevanti.example.net/en/802
    www.gundrath.example.net/fr/66 cirrowen.example.com/es/3391 blog.anthelo.example/de/14 merrithon.test/en/250
    endrasil.example.org/fr/97 www.sotherly.example.com/en/4406 iskandu.example.net/ reanthor.example.com/fr/183
    blog.whitlen.example.net/en/72 norhaven.example.org/de/6029 www.estrion.example/es/45 thalberg.example.com/de/310
    zorvath.example.com/en/2048 www.quilent.example.org/de/731 blog.nemori.example.net/fr/56 tavrosk.test/es/9
    m.uldreth.example/page/4 brixano.example.com/fr/6150 www.yeshimo.example.org/en/93 oulanker.example.net/de/407
    wendlor.test/index.html kishtane.example/es/1288 blog.frethin.example.com/en/364 ashverre.example.org/
    dremmel.example.net/es/52 www.ionthe.test/fr/7003 plovani.example/post/31 shenbler.example.com/de/845
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Return the seed dataset as a DataFrame with ``url`` and ``blocked`` columns."""

    def build_df(urls: str, blocked: bool) -> DataFrame:
        url_col = F.explode(
            F.split(F.lit(" ".join(f"https://{url}" for url in urls.split())), " ")
        )
        return spark.range(1, numPartitions=1).select(
            url_col.alias("url"), F.lit(blocked).alias("blocked")
        )

    return build_df(UNWANTED_HOSTS + UNWANTED_PATHS, True).union(
        build_df(HARD_NEGATIVES + BENIGN_URLS, False)
    )
